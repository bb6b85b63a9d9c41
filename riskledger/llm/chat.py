"""Training text from conversation logs.

A log holds events: whole messages, streamed pieces, edits and restarts. They are folded into
each message's final text, and the messages of a conversation are rendered in order with
control marks around every turn and the assistant's texts marked for training.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OPEN, ROLE_END, CLOSE = "<s>[INST]", "[/INST]", "</s>"

# A control mark inside a text gets a backslash after its first character, and one that has
# backslashes there already gets one more. Taking one away restores the text.
_MARK = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")


def escape(text: str) -> str:
    return _MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans (code points) of the trained role's texts."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = OPEN + escape(role) + ROLE_END, escape(text)
        if role == trained:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(pieces), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    parts = (turn[len(OPEN) :].split(ROLE_END, 1) for turn in formatted.split(CLOSE)[:-1])
    return [(unescape(role), unescape(text)) for role, text in parts]


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, message_id, at, role and text: every message as its events leave it.

    Events have conv_id, message_id, seq, kind, role and text. In order of seq, a "delta"
    appends its text; any other kind ("message", "edit", "regenerate") replaces all that came
    before with its own text. NULL texts are empty. A message stands where its first event
    does and has that event's role. Events equal in all columns are deliveries of the same
    event and count once; others with the same seq are taken by kind, then text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    messages = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_set(event)).alias("events"))
    restart = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"] != "delta", i)))
    live = F.slice("events", F.coalesce(restart, F.lit(0)) + 1, F.size("events"))
    return messages.select(
        "conv_id", "message_id", F.col("events")[0]["seq"].alias("at"), F.col("events")[0]["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def format_conversations(events: DataFrame, trained: str = "assistant") -> DataFrame:
    """conv_id, n_turns, formatted and loss_spans for every conversation of an event log.

    loss_spans (start, end) count code points of ``formatted`` and cover the texts of the
    role ``trained``. A NULL role is an empty one. Each conversation becomes one value, so a
    conversation's final text has to fit into memory; superseded drafts are left out before.
    """
    turn = F.struct("at", "message_id", F.coalesce("role", F.lit("")).alias("role"), "text")
    turns = final_messages(events).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    schema = StructType([
        turns.schema["conv_id"],
        *StructType.fromDDL("n_turns bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"),
    ])
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                turns = [(t["role"], t["text"]) for t in batch.column(1)[i].as_py()]
                formatted, spans = render(turns, trained)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.array([len(turns)]), pa.array([formatted]),
                     pa.array([[{"start": a, "end": b} for a, b in spans]], spans_type)], names=schema.names)

    return turns.mapInArrow(run, schema)


def digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them, as counts and digests.

    turns_sha256 covers role, line break, text, line break of every turn; loss_chars and
    loss_sha256 the unescaped texts under the loss spans, one after the other.
    """

    @F.pandas_udf("turns_sha256 string, loss_chars long, loss_sha256 string")
    def read(texts, spans):
        import pandas as pd

        rows = []
        for text, marked in zip(texts, spans):
            turns = "".join(f"{role}\n{said}\n" for role, said in read_back(text))
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in marked)
            rows.append((sha256(turns.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256"])

    return formatted.withColumn("read", read("formatted", "loss_spans")).select(
        "conv_id", "n_turns", "read.*", F.length("formatted").cast("bigint").alias("formatted_chars")
    )
