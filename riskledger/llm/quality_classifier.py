"""A quality classifier that asks how much a text reads like trusted text.

Word n-gram models are counted over the trusted texts only, one per language and fold. A
document is rejected when its perplexity is above nearly all trusted texts'. Each is scored by
the model of the other fold's trusted texts, so no text is judged by a model that has seen it
and the threshold is a held-out one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm import language_model
from riskledger.llm.texts import saved

# The share of trusted texts whose perplexity lies within the threshold.
TRUSTED_SHARE = 0.995


def classify(docs: DataFrame, trusted: DataFrame, share: float = TRUSTED_SHARE) -> DataFrame:
    """doc_id, lang, perplexity, threshold and kept for every document.

    ``trusted`` holds the doc_id of the texts to learn from; repeats and unknown ids don't
    matter. The threshold is the ``share`` quantile of their perplexities, per language.
    Where a language has too little trusted text for a score or a threshold, its documents
    are kept; documents without text never are. An empty language counts as NULL, a
    language of its own.
    """
    known = docs.select("doc_id", F.when(F.col("lang") != "", F.col("lang")).alias("lang"), "text")
    ids = trusted.select("doc_id").distinct()
    keyed = known.select("doc_id", "lang", (F.length("text") > 0).alias("has_text"), language_model.text_key().alias("text_key"))
    # Texts stay where they are: only hashes of their ids meet those of the trusted ones.
    texts = known.select(language_model.text_key().alias("text_key"), "lang", "text", F.lit(True).alias("learn"), F.xxhash64("doc_id").alias("mark"))
    marks = ids.select(F.col("doc_id").try_cast(known.schema["doc_id"].dataType).alias("id")).where("id IS NOT NULL").select(F.xxhash64("id").alias("mark"))
    scores = language_model.scores(texts, language_model.shards_for(known), trusted=marks)
    scored = saved(keyed.join(scores, "text_key", "left").withColumn("perplexity", F.exp("score")))
    limits = scored.join(ids, "doc_id", "left_semi").groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx("perplexity", share, 10_000).alias("threshold")
    )
    within = F.col("perplexity") <= F.col("threshold")
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "perplexity", "threshold", (F.coalesce("has_text", F.lit(False)) & F.coalesce(within, F.lit(True))).alias("kept")
    )
