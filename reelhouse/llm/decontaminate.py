"""Benchmark passages in training documents, found by winnowing.

Of every ``WINDOW - K + 1`` consecutive runs of ``K`` words, the one of least hash is
a fingerprint. Texts that share ``WINDOW`` words in a row therefore share one, whatever
surrounds the passage. Documents and benchmark items join on fingerprints, and each
hit is extended to all windows of the item that the document holds, word for word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import store

# Words in a row that count as a passage, and words in a fingerprint.
WINDOW = 10
K = 5

# A-Z become lower case and all other ASCII characters but digits become blanks; the rest are words.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column | str) -> Column:
    """The words of a text: runs of letters, digits and anything beyond ASCII, A-Z lower-cased. Null has none."""
    blanked = F.translate(F.coalesce(text, F.lit("")), _UPPER + _BETWEEN, _LOWER + " " * len(_BETWEEN))
    return F.array_remove(F.split(blanked, " "), "")


def _runs(words: Column, size: int) -> Column:
    """A hash of every run of ``size`` words."""

    def hashed(codes: Column) -> Column:
        every = F.transform(codes, lambda _, i: F.xxhash64(F.lit(size), *[F.get(codes, i + k) for k in range(size)]))
        return F.slice(every, 1, F.greatest(F.size(codes) - (size - 1), F.lit(0)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def fingerprints(words: Column) -> Column:
    """The distinct fingerprints of a text of ``WINDOW`` words or more; others have none."""
    span = WINDOW - K + 1

    def least(runs: Column) -> Column:
        every = F.transform(runs, lambda x, i: F.least(x, *[F.get(runs, i + k) for k in range(1, span)]))
        return F.array_distinct(F.slice(every, 1, F.greatest(F.size(runs) - (span - 1), F.lit(0))))

    return _let(_runs(words, K), least)


def _windows(words: Column, size: Column) -> Column:
    """All runs of ``size`` words, each as one string."""

    def joined(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - size + 1)
        return F.when(F.size(w) >= size, F.transform(starts, lambda i: F.array_join(F.slice(w, i, size), " ")))

    return F.coalesce(_let(words, joined), F.array().cast("array<string>"))


def _passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts of ``docs(doc_id, text)``, and the places where they hold windows of ``items(item_id, words)``."""
    items = store(items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW))).where("size > 0"), "items")
    short = [r[0] for r in items.where(F.col("size") < WINDOW).select("size").distinct().collect()]  # at most WINDOW - 1
    own = F.when(F.col("size") == WINDOW, fingerprints(F.col("words")))
    for n in short:
        own = own.when(F.col("size") == n, _runs(F.col("words"), n))
    known = store(items.select("item_id", F.explode(own).alias("print")), "item-prints")

    def facts(words: Column) -> Column:
        prints = F.concat(fingerprints(words), *[_runs(words, n) for n in short])
        return F.struct(F.size(words).cast("long").alias("n_words"), prints.alias("prints"))

    counted = store(docs.select("doc_id", _let(text_words("text"), facts).alias("facts")).select("doc_id", "facts.*"), "doc-prints")
    found = counted.select("doc_id", F.explode("prints").alias("print")).join(known, "print")
    pairs = store(found.select("doc_id", "item_id").distinct(), "pairs")

    windows = items.select("item_id", "size", F.array_distinct(_windows(F.col("words"), F.col("size"))).alias("windows"))
    both = docs.join(pairs, "doc_id").join(windows, "item_id")
    hits = both.select("doc_id", "item_id", "size", "windows", F.posexplode(_windows(text_words("text"), F.col("size"))).alias("at", "window"))
    hits = hits.where(F.array_contains("windows", F.col("window")))
    hits = hits.select("doc_id", "item_id", (F.col("at") + 1).alias("first"), (F.col("at") + F.col("size")).alias("last"))
    return counted.select("doc_id", "n_words"), store(hits, "hits")


def contamination(docs: DataFrame, id_column: str, text_column: str, items: DataFrame, item_column: str, item_text: str) -> DataFrame:
    """Per document the number of words, of words inside benchmark passages, and the items these come from.

    A passage is any ``WINDOW`` consecutive words of an item, or the whole of a shorter
    item. Null and empty texts have no words. Ids of documents are unique; other
    columns are not read. Documents without hits have 0 and an empty list; an empty
    table of documents or items gives no hits.

    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items``, ids as text in order.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    counted, hits = _passages(docs, items.select(F.col(item_column).alias("item_id"), text_words(item_text).alias("words")))
    before = Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("doc_id", "first", "last").distinct().withColumn("done", F.max("last").over(before))
    new = F.greatest(F.col("last") - F.greatest(F.coalesce("done", F.lit(0)), F.col("first") - 1), F.lit(0))
    covered = spans.groupBy("doc_id").agg(F.sum(new).alias("n_hit"))
    sources = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return counted.join(covered.join(sources, "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
