"""Reports that explain what a load will do or why it did it."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import iso_date
from reelhouse.operators.antijoin import null_pattern, patterns_present
from reelhouse.operators.joins import bounded_broadcast, materialize
from reelhouse.operators.merge import film_date_choices
from reelhouse.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_KEY

KEY = list(WAREHOUSE_KEY)


def parse_date_pattern(documents: DataFrame) -> DataFrame:
    """Each film document's release date read strictly as yyyy-MM-dd; NULL where it does not parse."""
    return documents.select("url", "title", "release_date", iso_date(F.col("release_date")).alias("date_value"))


def duplicate_target_keys(dw: DataFrame) -> DataFrame:
    """Warehouse keys held by more than one row, with their row and version counts."""
    return (
        dw.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.countDistinct("source_timestamp").cast("long").alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
    )


def version_conflicts(batch: DataFrame) -> DataFrame:
    """Batch keys arriving with several versions, and the price the refresh would take first."""
    usable = batch.where(
        F.col("film_name").isNotNull()
        & F.col("poster_content").isNotNull()
        & F.col("cust_id").isNotNull()
        & F.col("source_timestamp").isNotNull()
    )
    return (
        usable.groupBy(*KEY)
        .agg(
            F.countDistinct("source_timestamp").cast("long").alias("n_versions"),
            F.min("source_timestamp").alias("min_version"),
            F.max("source_timestamp").alias("max_version"),
            F.max(F.struct("source_timestamp", "price")).alias("top"),
        )
        .where(F.col("n_versions") >= 2)
        .select(*KEY, "n_versions", "min_version", "max_version", F.col("top.price").alias("chosen_price"))
    )


def film_date_conflicts(documents: DataFrame) -> DataFrame:
    """Titles whose documents carry more than one valid release date."""
    dated = documents.where(F.col("title").isNotNull()).select(
        F.col("title").alias("film_name"), iso_date(F.col("release_date")).alias("d")
    )
    return (
        dated.where(F.col("d").isNotNull())
        .groupBy("film_name")
        .agg(
            F.countDistinct("d").cast("long").alias("n_dates"),
            F.min("d").alias("min_date"),
            F.max("d").alias("max_date"),
        )
        .where(F.col("n_dates") >= 2)
    )


def stale_film_dates(dw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stored release dates that differ from the film documents: the rows the next load re-dates."""
    doc_dates = lookup.select(F.col("film_name"), iso_date(F.col("release_date")).alias("release_date"))
    choices = bounded_broadcast(materialize(film_date_choices(doc_dates)))
    stored = F.col("date_filmed")
    differing = F.when(stored != F.col("d1"), F.col("d1")).otherwise(F.col("d2"))
    return (
        dw.where(stored.isNotNull())
        .join(choices, "film_name")
        .withColumn("document_date", differing)
        .where(F.col("document_date").isNotNull())
        .groupBy("film_name", F.col("date_filmed").alias("stored_date"))
        .agg(F.max("document_date").alias("document_date"), F.count(F.lit(1)).cast("long").alias("n_rows"))
    )


def orphan_target_rows(dw: DataFrame, sales: DataFrame) -> DataFrame:
    """Warehouse rows whose customer no longer has any sale of that poster (NULL equals NULL)."""
    owners = sales.select("poster_content", "cust_id").distinct()
    cond = dw["poster_content"].eqNullSafe(owners["poster_content"]) & dw["cust_id"].eqNullSafe(owners["cust_id"])
    return dw.join(owners, cond, "left_anti").select(*WAREHOUSE_COLUMNS)


def null_key_blockers(dw: DataFrame, batch: DataFrame) -> DataFrame:
    """Warehouse rows with a NULL key column and how many batch rows each one blocks.

    A target row with NULL columns blocks every batch row that, on each of
    its non-NULL key columns, is equal or NULL. For each NULL pattern the
    batch is counted by that pattern's non-NULL columns, and a target key
    sums the counts of every variant of itself with some of those columns
    set to NULL. Work is on distinct keys and grouped counts, so repeated
    rows and hot keys cost nothing extra.
    """
    has_null = F.col("poster_content").isNull() | F.col("cust_id").isNull() | F.col("film_name").isNull()
    blockers = dw.where(has_null)
    keys = materialize(blockers.select(*KEY).distinct())
    counted = []
    for p in patterns_present(keys, KEY):
        present = [k for i, k in enumerate(KEY) if not (p >> i) & 1]
        group = keys.where(null_pattern(KEY) == p)
        batch_counts = batch.groupBy(*present).agg(F.count(F.lit(1)).alias("c"))
        variants = []
        for r in range(len(present) + 1):
            for nulled in combinations(present, r):
                probe = [
                    (F.lit(None).cast(group.schema[k].dataType) if k in nulled else F.col(k)).alias(f"_q_{k}")
                    for k in present
                ]
                variants.append(group.select(*KEY, *probe))
        probes = variants[0]
        for v in variants[1:]:
            probes = probes.unionByName(v)
        cond = None
        for k in present:
            eq = probes[f"_q_{k}"].eqNullSafe(batch_counts[k])
            cond = eq if cond is None else cond & eq
        if cond is None:
            total = batch.count()
            counted.append(group.select(*KEY, F.lit(total).cast("long").alias("n_blocked")))
            continue
        sums = (
            probes.join(batch_counts, cond, "inner")
            .groupBy(*[probes[k] for k in KEY])
            .agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_blocked"))
        )
        counted.append(sums)
    if not counted:
        return blockers.select(*WAREHOUSE_COLUMNS, F.lit(0).cast("long").alias("n_blocked"))
    per_key = counted[0]
    for part in counted[1:]:
        per_key = per_key.unionByName(part)
    cond = None
    for k in KEY:
        eq = blockers[k].eqNullSafe(per_key[k])
        cond = eq if cond is None else cond & eq
    joined = blockers.join(per_key, cond, "left")
    return joined.select(
        *[blockers[c] for c in WAREHOUSE_COLUMNS], F.coalesce(per_key["n_blocked"], F.lit(0)).cast("long").alias("n_blocked")
    )


def unmatched_poster_summary(quarantined: DataFrame) -> DataFrame:
    """Per poster the load sets aside: why, how many distinct sales and how many customers.

    Non-starship posters, names in another case or with trailing blanks and
    ships that list no film each show up as one line, so a data team can see
    what the load drops and fix the names that should have matched.
    """
    return quarantined.groupBy("poster_content", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("n_sales"),
        F.countDistinct("cust_id").cast("long").alias("n_customers"),
    )
