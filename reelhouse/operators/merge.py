"""The incremental warehouse load: insert new keys, correct film dates, refresh versions.

The three steps run in order and each sees the previous one's output, as one
transaction would. Nothing is deleted and no step changes the row count
except the insert, and no step multiplies rows:

* insert: NULL-aware, by looking at all rows of a key together;
* date correction: one row per film with its two greatest dates, broadcast;
* refresh: the two greatest versions of each key. A load finds them while it
  inserts, so the table and the batch are shuffled once for both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.guards import fail_if
from reelhouse.functions.text import trimmed_length
from reelhouse.operators.antijoin import has_pattern, null_aware_anti_join, patterns_present
from reelhouse.operators.joins import bounded_broadcast, dealt, materialize
from reelhouse.schemas import BATCH_COLUMNS, WAREHOUSE_COLUMNS, WAREHOUSE_KEY, WAREHOUSE_LIMITS, WAREHOUSE_NOT_NULL

KEY = list(WAREHOUSE_KEY)
# Version choices that ride along from the insert to the refresh.
CHOICES = ("first", "second")

# Partial keys of the target up to this many are broadcast to the batch.
PARTIAL_KEYS = 2_000_000
FLAGS = ("inserted", "date_fixed", "refreshed")


def _date(load_date: dt.date | str) -> Column:
    return F.lit(load_date).cast("date") if isinstance(load_date, str) else F.lit(load_date)


def new_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose (film, poster, customer) key is not yet in the target, by ``NOT IN`` rules."""
    return null_aware_anti_join(batch.select(*BATCH_COLUMNS), target.select(*KEY), KEY)


def _blocked_by_partial_keys(arriving: DataFrame, partial: DataFrame) -> DataFrame:
    """Batch rows with a whole key, ``blocked`` where a target key with NULLs, other than just a NULL poster, matches."""
    arriving = arriving.withColumn("blocked", F.lit(False))
    for pattern in patterns_present(partial, KEY):
        cols = [k for i, k in enumerate(KEY) if not (pattern >> i) & 1]
        if not cols:
            return arriving.withColumn("blocked", F.lit(True))
        if cols != ["film_name", "cust_id"]:
            blocking = partial.where(has_pattern(KEY, pattern)).select(*cols, F.lit(True).alias("_hit"))
            arriving = arriving.join(bounded_broadcast(blocking, PARTIAL_KEYS), cols, "left")
            arriving = arriving.withColumn("blocked", F.col("blocked") | F.col("_hit").isNotNull()).drop("_hit")
    return arriving


def insert_new(target: DataFrame, batch: DataFrame, load_date, flagged: bool = False, versions: bool = False) -> DataFrame:
    """The target plus every unblocked batch row, stamped with ``load_date``.

    Batch rows sharing a key all go in, since the key is not unique; a key
    already present gets no new row, by ``NOT IN`` rules.

    Rows of both tables meet by film and customer, where a target row with a NULL
    poster blocks all posters, and within that by key. They are sorted once for both, in
    tasks of a bounded size, so both tables are counted first and should be stored. ``versions`` adds the columns of
    :func:`version_choices`, for :func:`refresh_on_version`, found on the way.
    """
    whole = has_pattern(KEY, 0)
    placed = F.col("film_name").isNotNull() & F.col("cust_id").isNotNull()
    old = target.select(*WAREHOUSE_COLUMNS).withColumn("inserted", F.lit(False))
    arriving = batch.select(*BATCH_COLUMNS).withColumn("timestamp", _date(load_date)).withColumn("inserted", F.lit(True))
    partial = materialize(target.where(~whole).select(*KEY).distinct())

    columns = [*WAREHOUSE_COLUMNS, "inserted"]
    both = old.where(placed).withColumn("blocked", F.lit(False))
    both = both.unionByName(_blocked_by_partial_keys(arriving.where(whole), partial).select(*columns, "blocked"))
    both = dealt(both, target.count() + batch.count(), "film_name", "cust_id")
    buyer, key = (Window.partitionBy(*c) for c in (("film_name", "cust_id"), ("film_name", "cust_id", "poster_content")))
    both = both.withColumn("blocked", F.col("blocked") | F.max(~F.col("inserted")).over(key))
    if versions:
        pick = F.struct("price", "sales_rep", "promo_code").alias("pick")
        candidate = F.when(F.col("inserted") & F.col("source_timestamp").isNotNull(), F.struct(F.col("source_timestamp").alias("version"), pick))
        both = both.withColumn("first", F.max(candidate).over(key))
        older = F.when(F.col("source_timestamp") < F.col("first.version"), candidate)
        both = both.withColumn("second", F.max(older).over(key))
        columns += CHOICES
    # Last, since rows sorted by key are sorted by film and customer, too.
    any_poster = F.max(~F.col("inserted") & F.col("poster_content").isNull()).over(buyer)
    both = both.withColumn("blocked", F.col("blocked") | any_poster)
    rows = both.where(~F.col("inserted") | ~F.col("blocked")).select(*columns)

    others = old.where(~placed).unionByName(null_aware_anti_join(arriving.where(~whole), target.select(*KEY), KEY))
    rows = rows.unionByName(others, allowMissingColumns=True)
    return rows if flagged else rows.drop("inserted")


def distinct_film_dates(batch: DataFrame) -> DataFrame:
    """The batch's distinct (release date, film) pairs, the input of the date correction."""
    return batch.select(F.col("date_filmed").alias("release_date"), "film_name").distinct()


def film_date_choices(film_dates: DataFrame) -> DataFrame:
    """Per film, its greatest and second greatest non-NULL release date.

    A row whose stored date differs from the greatest takes the greatest;
    a row holding the greatest takes the second, when there is one. Both come
    from one aggregate, so the batch behind the dates is read once.
    """
    dated = film_dates.where(F.col("release_date").isNotNull()).groupBy("film_name")
    dates = dated.agg(F.sort_array(F.collect_set("release_date"), asc=False).alias("dates"))
    return dates.select("film_name", F.get("dates", 0).alias("d1"), F.get("dates", 1).alias("d2"))


def correct_film_date(rows: DataFrame, film_dates: DataFrame, load_date, flagged: bool = False) -> DataFrame:
    """Correct ``date_filmed`` on every row of a film whose date changed, in the batch or not.

    The match is on film name alone, and a film has few rows of the table's
    billions, so the per-film choices (one row per film) are stored and
    broadcast rather than shuffling the table on the film. A NULL stored date
    is never filled in and a NULL incoming date never clears one.
    """
    choices = bounded_broadcast(materialize(film_date_choices(film_dates)))
    joined = rows.join(choices, "film_name", "left")
    stored = F.col("date_filmed")
    new = (
        F.when(stored.isNull() | F.col("d1").isNull(), stored)
        .when(stored != F.col("d1"), F.col("d1"))
        .when(F.col("d2").isNotNull(), F.col("d2"))
        .otherwise(stored)
    )
    changed = stored.isNotNull() & (new != stored)
    out = joined.withColumn("_changed", changed).withColumn("date_filmed", new).withColumn(
        "timestamp", F.when(F.col("_changed"), _date(load_date)).otherwise(F.col("timestamp"))
    )
    extra = [c for c in rows.columns if c not in WAREHOUSE_COLUMNS]
    if flagged:
        out = out.withColumn("date_fixed", F.col("_changed"))
        extra = [c for c in extra if c != "date_fixed"] + ["date_fixed"]
    return out.select(*WAREHOUSE_COLUMNS, *extra)


def version_choices(batch: DataFrame) -> DataFrame:
    """Per key, the batch rows the refresh may pick: the greatest and second greatest version.

    Within one version the row with the greatest price, then sales_rep, then
    promo_code wins, NULLs last. The batch is first reduced to one row per
    (key, version) with an aggregate that combines before the shuffle, so
    many copies of one sale cost nothing; a key then holds one row per
    distinct sale date, and one window over the key takes the top two.
    """
    usable = batch.where(
        F.col("film_name").isNotNull()
        & F.col("poster_content").isNotNull()
        & F.col("cust_id").isNotNull()
        & F.col("source_timestamp").isNotNull()
    )
    # Combining per task before the shuffle keeps a (key, version) that holds many copies
    # cheap; after it no key holds more rows than it has sale dates, which bounds the window.
    per_version = usable.groupBy(*KEY, "source_timestamp").agg(
        F.max(F.struct("price", "sales_rep", "promo_code")).alias("pick")
    )
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("source_timestamp").desc())
    candidate = F.struct(F.col("source_timestamp").alias("version"), "pick")
    ranked = per_version.select(
        *KEY,
        candidate.alias("first"),
        F.lead(candidate).over(newest_first).alias("second"),
        F.row_number().over(newest_first).alias("rank"),
    )
    return ranked.where(F.col("rank") == 1).drop("rank")


def refresh_on_version(rows: DataFrame, batch: DataFrame, load_date, flagged: bool = False) -> DataFrame:
    """Type-1 update: take price, rep, promo code and version from the batch where versions differ.

    A batch row qualifies when the whole key matches (no NULLs) and both
    versions are non-NULL and differ; an older incoming version overwrites a
    newer one too. Among qualifying rows the greatest version wins. Rows from
    :func:`insert_new` may bring the choices along; others are joined with them.
    """
    joined = rows if set(CHOICES) <= set(rows.columns) else rows.join(version_choices(batch), KEY, "left")
    stored = F.col("source_timestamp")
    chosen = (
        F.when(stored.isNull() | F.col("first").isNull(), F.lit(None))
        .when(stored != F.col("first.version"), F.col("first"))
        .when(F.col("second").isNotNull(), F.col("second"))
    )
    out = joined.withColumn("_chosen", chosen)
    hit = F.col("_chosen").isNotNull()
    out = (
        out.withColumn("price", F.when(hit, F.col("_chosen.pick.price")).otherwise(F.col("price")))
        .withColumn("sales_rep", F.when(hit, F.col("_chosen.pick.sales_rep")).otherwise(F.col("sales_rep")))
        .withColumn("promo_code", F.when(hit, F.col("_chosen.pick.promo_code")).otherwise(F.col("promo_code")))
        .withColumn("source_timestamp", F.when(hit, F.col("_chosen.version")).otherwise(stored))
        .withColumn("timestamp", F.when(hit, _date(load_date)).otherwise(F.col("timestamp")))
    )
    extra = [c for c in rows.columns if c not in (*WAREHOUSE_COLUMNS, *CHOICES)]
    if flagged:
        out = out.withColumn("refreshed", hit)
        extra = [c for c in extra if c != "refreshed"] + ["refreshed"]
    return out.select(*WAREHOUSE_COLUMNS, *extra)


def warehouse_rules(df: DataFrame) -> DataFrame:
    """Fail when a row breaks the warehouse's not-null or length rules (trailing blanks not counted)."""
    rules = [(F.col(c).isNull(), f"{c} is NULL in a warehouse row") for c in WAREHOUSE_NOT_NULL]
    rules += [
        (trimmed_length(F.col(c)) > n, F.concat(F.lit(f"{c} longer than {n} characters: "), F.col(c)))
        for c, n in WAREHOUSE_LIMITS.items()
    ]
    return fail_if(df, rules)


def merge_flagged(
    target: DataFrame, batch: DataFrame, load_date, film_dates: DataFrame | None = None
) -> DataFrame:
    """The merged table with flags ``inserted``, ``date_fixed`` and ``refreshed`` per row."""
    dates = film_dates if film_dates is not None else distinct_film_dates(batch)
    step1 = insert_new(target, batch, load_date, flagged=True, versions=True)
    step2 = correct_film_date(step1, dates, load_date, flagged=True)
    step3 = refresh_on_version(step2, batch, load_date, flagged=True)
    return warehouse_rules(step3)


def warehouse_merge(target: DataFrame, batch: DataFrame, load_date, film_dates: DataFrame | None = None) -> DataFrame:
    """The whole load of ``batch`` into ``target``: insert, correct dates, refresh versions, check.

    ``film_dates`` may give the batch's distinct (release_date, film_name)
    pairs when they are known from a smaller table; by default they are
    computed from the batch.
    """
    return merge_flagged(target, batch, load_date, film_dates).select(*WAREHOUSE_COLUMNS)


def changed_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Pairs of target and batch rows of the same full key whose versions are both set and differ."""
    t = target.where(F.col("source_timestamp").isNotNull()).select(
        *KEY, F.col("source_timestamp").alias("stored_version"), F.col("price").alias("stored_price")
    )
    s = batch.where(F.col("source_timestamp").isNotNull()).select(
        *KEY, F.col("source_timestamp").alias("incoming_version"), F.col("price").alias("incoming_price")
    )
    return (
        t.join(s, KEY)
        .where(F.col("stored_version") != F.col("incoming_version"))
        .select(*KEY, "stored_version", "incoming_version", "stored_price", "incoming_price")
    )


def load_counts(batch: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row of counts of a load, computed in one aggregate over the batch and the result."""
    rows = flagged.select(
        F.lit(0).alias("is_batch"),
        F.col("inserted").cast("int").alias("i"),
        F.col("date_fixed").cast("int").alias("d"),
        F.col("refreshed").cast("int").alias("r"),
    )
    stage = batch.select(F.lit(1).alias("is_batch"), F.lit(0).alias("i"), F.lit(0).alias("d"), F.lit(0).alias("r"))
    both = rows.unionByName(stage)
    return both.agg(
        F.coalesce(F.sum("is_batch"), F.lit(0)).cast("long").alias("n_stage"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("n_inserted"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("n_date_fixed"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("n_refreshed"),
        F.coalesce(F.sum(1 - F.col("is_batch")), F.lit(0)).cast("long").alias("n_final"),
    )


def load_change_log(flagged: DataFrame) -> DataFrame:
    """The rows a load added or changed, with ``action`` insert, refresh or date_fix."""
    action = (
        F.when(F.col("inserted"), F.lit("insert"))
        .when(F.col("refreshed"), F.lit("refresh"))
        .when(F.col("date_fixed"), F.lit("date_fix"))
    )
    return flagged.withColumn("action", action).where(F.col("action").isNotNull()).select(*WAREHOUSE_COLUMNS, "action")
