"""Web archives (WARC) in which every payload is stored once.

Pages with equal payloads are found by shuffling their digests, not the pages. The first one
becomes a response record, the others become revisit records that refer to it. Spark's text
writer and reader do the storing: all records of one run begin with a random number of 128
bits, like the boundary of a MIME message, so a reader can split archives anywhere without
mistaking a payload for a record.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.texts import saved

CRLF = "\r\n"
RECORD_ID = "WARC-Record-ID: <urn:x-archive:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload string"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as archives state it."""
    digits = F.sha1(payload)
    five = lambda k: F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*map(five, range(1, 41, 5))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of every page whose payload a page with a smaller id has.

    ``pages`` has page_id and digest. Equal digests are reduced to their smallest page_id
    before they are shuffled.
    """
    firsts = pages.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = firsts.where(F.col("last") > F.col("refers_to")).drop("last")
    return pages.join(shared, "digest").where(F.col("page_id") > F.col("refers_to")).distinct()


def _head(archive: str) -> Column:
    """The header of a record, up to and with the empty line; absent fields are left out."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = lambda page: F.concat(F.lit(f"<urn:x-archive:{archive}:"), page.cast("string"), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(name + ": "), value)
    again = F.col("refers_to").isNotNull()
    safe_url = F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "%20")
    return F.concat_ws(
        CRLF, F.lit("WARC/1.1"), field("WARC-Record-ID", record(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")), field("WARC-Target-URI", safe_url),
        F.lit(f"WARC-Date: {now}"),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.lit(f"WARC-Profile: {PROFILE}")), field("WARC-Refers-To", record(F.col("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"), field("Content-Length", F.octet_length("block").cast("string")),
        F.lit(CRLF),
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes the pages (page_id, url, html) as compressed WARC files into the new folder ``path``.

    Of pages with equal html, NULL being the empty one, the one with the smallest page_id is
    a response and keeps its payload; the others are revisits without one. Rows without page_id
    are responses, as are rows that repeat a response. Blanks and control characters in
    addresses become %20. Other columns are not stored.
    """
    archive = str(uuid.uuid4())
    texts = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    known = texts.join(revisits(saved(texts.select("page_id", "digest"))), ["page_id", "digest"], "left")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "html")).otherwise(http)
    record = F.concat(_head(archive), "block")
    known.withColumn("block", block).select(record).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives that ``write_archives`` wrote, with the columns of RECORDS.

    The payload of revisits is NULL; ``resolve`` gets it from the responses they refer to.
    """
    first = spark.read.text(path).where(F.startswith("value", F.lit(RECORD_ID))).first()
    if first is None:
        return spark.createDataFrame([], RECORDS)
    boundary = first["value"][: len(RECORD_ID) + 37]
    records = spark.read.option("lineSep", f"WARC/1.1{CRLF}{boundary}").text(path).where("value != ''")
    part = F.split("value", CRLF * 2, 3)
    field = lambda name: F.nullif(F.regexp_extract(part[0], f"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    kind = field("WARC-Type")
    return records.select(
        F.nullif(F.substring_index("value", ">", 1), F.lit("")).cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), kind.alias("record_type"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.regexp_extract(field("WARC-Refers-To"), ":([0-9-]+)>", 1).cast("long").alias("refers_to"),
        F.when(kind == "response", F.substring(part[2], F.lit(1), F.length(part[2]) - 4)).alias("payload"),
    )


def resolve(records: DataFrame) -> DataFrame:
    """The records with every payload, joined to revisits from their responses, and its size in bytes."""
    size = F.octet_length("payload").cast("long")
    originals = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(
        F.any_value("payload").alias("original"), F.any_value(size).alias("original_bytes"))
    return records.join(originals, ["refers_to", "payload_digest"], "left").select(
        "page_id", "url", "record_type", "payload_digest", "refers_to",
        F.coalesce("payload", "original").alias("payload"), F.coalesce(size, "original_bytes").alias("payload_bytes"))
