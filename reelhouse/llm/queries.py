"""The corpus operators applied to whole tables.

Each function takes (spark, data_dir), where ``data_dir`` holds ``documents``,
``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``, and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, personal
from reelhouse.llm.decontaminate import contamination
from reelhouse.llm.exact import exact_duplicates
from reelhouse.llm.language import fit_languages, held_out, identify_languages
from reelhouse.llm.lines import drop_shared_lines
from reelhouse.llm.quality import fit_quality, score_quality, text_statistics
from reelhouse.llm.similar import near_duplicates
from reelhouse.llm.storage import store
from reelhouse.llm.suffixes import text_scores
from reelhouse.llm.urls import Rule, judge_urls
from reelhouse.llm.webpages import extract_text

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, all spans as ``kind:start:end``, and a digest of the formal ones."""

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = personal.personal_data(_texts(spark, data_dir), "doc_id", "text")
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal.FORMAL],
        _sha256(listed(of(*personal.FORMAL))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of those equal to it."""
    found = exact_duplicates(_texts(spark, data_dir), "doc_id", "text")
    return found.select(
        "doc_id",
        "keep_id",
        F.col("size").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the component it belongs to when texts of nine tenths equal word triples are linked."""
    return near_duplicates(_texts(spark, data_dir), "doc_id", "text", words=3, percent=90)


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lines before and after dropping those that other documents hold, with the digest of what is left."""
    found = drop_shared_lines(_texts(spark, data_dir), "doc_id", "text")
    return found.select("document.doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web page's main text."""
    found = extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"), "url", "html")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = bpe.encode(_texts(spark, data_dir), "doc_id", "text", ranks, decoded=True)
    return coded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that lie in benchmark passages, and a digest of the items these come from."""
    found = contamination(_texts(spark, data_dir), "doc_id", "text", table(spark, data_dir, "benchmark"), "item_id", "text")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and quality ``score`` of all ``docs``, learned from the labelled ones outside the held-out third."""
    statistics = store(text_statistics(docs, "doc_id", "text"), "statistics")
    labelled = statistics.join(labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")), "id")
    model = fit_quality(labelled.where(~held_out("id", 3, 1)))
    return score_quality(statistics, model).withColumnRenamed("id", "doc_id")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being of good quality."""
    scores = quality_scores(_texts(spark, data_dir), table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path and the verdict on its URL."""
    found = judge_urls(table(spark, data_dir, "pages"), "page_id", "url", URL_RULES)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "template")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled ones outside the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out("doc_id", 5, 0)), "text", "lang")
    found = identify_languages(docs, "doc_id", "text", model)
    return found.select(
        F.col("id").alias("doc_id"), held_out("id", 5, 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability, by word counts alone and in context, learned outside the held-out seventh."""
    found = text_scores(_texts(spark, data_dir), "doc_id", "text", ~held_out("doc_id", 7, 2))
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return found.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), *columns)
