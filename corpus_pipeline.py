"""From raw documents to training tokens, stage by stage.

Every stage is a function of (spark, docs, data_dir) and works on all documents that
the one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe
from reelhouse.llm.decontaminate import contamination
from reelhouse.llm.lines import drop_shared_lines
from reelhouse.llm.queries import RANK_FILE, quality_scores, table
from reelhouse.llm.similar import near_duplicates
from reelhouse.llm.storage import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not."""
    scores = quality_scores(docs, table(spark, data_dir, "labels"))
    return docs.join(scores.where("score >= 0.5"), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that three or more share but for one copy; ``n_chars`` follows the text."""
    found = drop_shared_lines(docs, "doc_id", "text").select("document.*", "text")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the least id."""
    found = near_duplicates(docs, "doc_id", "text")
    return docs.join(found.where("doc_id = component_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = contamination(docs, "doc_id", "text", table(spark, data_dir, "benchmark"), "item_id", "text")
    return docs.join(found.where("n_hit = 0"), "doc_id", "left_semi")


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers, checked by decoding them."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = bpe.encode(docs, "doc_id", "text", ranks, decoded=True)
    return coded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
