"""Licence detection by digests of canonical texts.

A text's canonical form ignores case, punctuation, white space, copyright lines and variant
spellings. Its digest is joined to the digests of known licences, both for whole documents
and for each of their lines, since notices usually stand on a line of their own. Built from
DataFrame functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.known_licences import DIGESTS, NOTICES, TEXTS, TITLES
from riskledger.llm.line_dedup import let, lines_of

# The digests of up to this many known texts are sent to every task; more are joined by a shuffle.
MAX_BROADCAST = 100_000

# Lines of lower-case text that begin with one of these marks, after any punctuation.
COPYRIGHT_MARKS = ("copyright", "(c)", "©", "all rights reserved")
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n©(]*(?:copyright\b|\(c\)|©|all rights reserved)[^\n]*$"

# Spellings that licence texts use for the same word, and the one kept.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
}


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright lines, in one spelling."""
    marked = lambda t: reduce(Column.__or__, [F.contains(t, F.lit(m)) for m in COPYRIGHT_MARKS])
    claimed = let(F.lower(text), lambda t: F.when(marked(t), F.regexp_replace(t, COPYRIGHT_LINE, "")).otherwise(t))
    words = F.concat(F.lit(" "), F.regexp_replace(claimed, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, kept in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {kept} "))
    return F.trim(words)


def known_licences(spark: SparkSession) -> DataFrame:
    """licence and text of the short licences and the notices that come with the library."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows += [(name, f"{title}\n\n{text}") for name, text in TEXTS.items() for title in TITLES[name]]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """doc_id, licence, scope ("document" or "line") and n of every licence found.

    A licence counts as a document's when the whole text is the licence, and as a line's
    when whole lines are (n of them). ``known`` has columns licence and text; by default the
    library's own, which add the digests of long licences. Known texts without any word are passed over, so empty and NULL documents
    match nothing. A document in one line counts in both scopes.
    """
    spark = docs.sparkSession
    # Never NULL, so that Spark adds no filter that computes the digests a second time.
    digest = lambda text: F.coalesce(let(canonical(text), lambda words: F.when(F.length(words) > 0, F.sha2(words, 256))), F.lit(""))
    digests = (known_licences(spark) if known is None else known).select("licence", digest(F.col("text")).alias("digest"))
    if known is None:
        long = [(name, value) for name, values in DIGESTS.items() for value in values]
        digests = digests.unionByName(spark.createDataFrame(long, "licence string, digest string"))
    digests = digests.where("length(digest) > 0").distinct()
    if digests.limit(MAX_BROADCAST + 1).count() <= MAX_BROADCAST:
        digests = F.broadcast(digests)
    part = lambda scope, text: F.struct(F.lit(scope).alias("scope"), text.alias("text"))
    parts = docs.where("text IS NOT NULL").select("doc_id", F.explode(F.concat(
        F.array(part("document", F.col("text"))), F.transform(lines_of(F.col("text")), lambda line: part("line", line)),
    )).alias("part"))
    read = parts.select("doc_id", "part.scope", digest(F.col("part.text")).alias("digest"))
    return read.join(digests, "digest").groupBy("doc_id", "licence", "scope").agg(F.count(F.lit(1)).alias("n"))
