"""Secrets in texts, found by regular expressions behind a trigram index.

Every rule's expression is turned into a Boolean trigram query: alternatives of trigrams
that any match must hold. An index of those trigrams tells which documents a rule has to
read; rules without mandatory trigrams read all. Built from DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.line_dedup import let


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression and, if ``least`` is set, how long a group must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Credential formats of widely used services, as their issuers document them.
SERVICE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; each match of the pattern holds all of one of them.

    An empty alternative means that some matches need hold no trigram at all.
    """

    def add(code, found):
        char = chr(code).lower()
        return {(seen | {run + char} if len(run) == 2 else seen, (run + char)[-2:]) for seen, run in found}

    def walk(items, found):
        for kind, value in items:
            if kind is op.LITERAL:
                found = add(value, found)
            elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
                found = {x for _, code in value for x in add(code, found)}
            elif kind is op.SUBPATTERN:
                found = walk(value[3], found)
            elif kind is op.BRANCH:
                found = {x for branch in value[1] for x in walk(branch, found)}
            elif kind is op.MAX_REPEAT and value[0] > 0:
                found = {(seen, "") for seen, _ in walk(value[2], found)}
            elif kind is not op.AT:
                found = {(seen, "") for seen, _ in found}
        return found

    return sorted({seen for seen, _ in walk(expressions.parse(pattern), {(frozenset(), "")})}, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and ``kinds``, the rules whose trigram query the document's postings satisfy.

    The table of wanted trigrams is broadcast; it is as small as the rules are few.
    """
    clauses = [
        (rule.kind, number, trigram, len(trigrams))
        for rule in rules for number, trigrams in enumerate(trigram_query(rule.pattern)) for trigram in sorted(trigrams)
    ]
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    known = F.array(*[F.lit(t) for t in sorted({c[2] for c in clauses})])
    held = let(F.lower("text"), lambda text: F.filter(known, lambda trigram: F.contains(text, trigram)))
    postings = docs.select("doc_id", F.explode(held).alias("trigram"))
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "clause").agg(F.count_distinct("trigram").alias("n"), F.first("needed").alias("needed"))
        .where("n = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """start, order, end and kind of a rule's matches, leftmost first, in code points."""
    pattern = F.lit(f"({rule.pattern})")
    lengths = lambda group: F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    parts = F.arrays_zip(gaps.alias("gap"), lengths(1).alias("size"), lengths(rule.group + 1).alias("held"))
    kind = "array<struct<start:int,place:int,end:int,kind:string>>"

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        keep = F.when(part["held"] >= rule.least, F.concat(state["out"], span)).otherwise(state["out"])
        return F.struct(F.coalesce(end, start).alias("at"), keep.cast(kind).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out"))
    any_match = F.regexp_count(text, F.lit(rule.pattern)) > 0 if rule.least else text.rlike(rule.pattern)
    return F.when(any_match, F.aggregate(parts, start, step, lambda state: state["out"])).otherwise(F.array().cast(kind))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """doc_id and ``secrets`` of every document: start, place of the rule, end and kind, sorted.

    Each rule's matches are leftmost and don't overlap; matches whose group is too short are
    dropped after matching. Offsets count code points, the end is exclusive. NULL and empty
    texts have no secrets. Rows without doc_id are not in the index, so all rules read them.
    """
    unindexed = [r.kind for r in rules if frozenset() in trigram_query(r.pattern)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = tuple(r for r in rules if r.kind not in unindexed)
    joined = texts.join(candidates(texts, indexed), "doc_id", "left")
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    found = [
        _spans(F.col("text"), rule, place) if rule.kind in unindexed
        else F.when(F.array_contains("kinds", rule.kind) | F.col("doc_id").isNull(), _spans(F.col("text"), rule, place)).otherwise(none)
        for place, rule in enumerate(rules)
    ]
    return joined.select("doc_id", F.array_sort(F.flatten(F.array(*found))).alias("secrets"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
