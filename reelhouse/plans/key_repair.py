"""Making film, poster and customer identify a warehouse row again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import materialize
from reelhouse.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_KEY
from reelhouse.sources import files
from reelhouse.sources.versioned import VersionedTable

# Of the rows that share a key, the one with the greatest values of these stays, in this order.
PREFERENCE = ("source_timestamp", "price", "sales_rep", "promo_code", "timestamp", "date_filmed")


def repair_keys(warehouse: VersionedTable, taken_out: VersionedTable) -> DataFrame:
    """Keep one whole row per key, take out the others and those with a NULL in the key.

    Rows with a NULL key block new sales of their film and poster, and repeated keys make
    a load's result ambiguous. NULLs come last in ``PREFERENCE``. What is taken out goes to
    a version of its own of ``taken_out``, with the reason ``null_key`` or ``repeated_key``,
    so that ``taken_out.history()`` and the warehouse together hold every row.

    The taken-out rows are published first, marked with the warehouse version they come
    from: a rerun after a stop between the two finds them and doesn't set them aside twice.
    A table without faults stays as it is.
    """
    source = files.base_name(warehouse.current_path() or warehouse.root)
    # Stored numbers tell copies apart, and spread a key that holds many rows over all tasks.
    rows = materialize(warehouse.read().withColumn("row", F.monotonically_increasing_id()))
    whole = rows.dropna(subset=list(WAREHOUSE_KEY))
    kept = materialize(whole.groupBy(*WAREHOUSE_KEY).agg(F.max(F.struct(*PREFERENCE, "row")).alias("best")).select(*WAREHOUSE_KEY, "best.*"))
    has_null = F.greatest(*[F.col(c).isNull() for c in WAREHOUSE_KEY])
    others = rows.join(kept.select("row"), "row", "left_anti")
    others = materialize(others.withColumn("reason", F.when(has_null, "null_key").otherwise("repeated_key")))
    if others.isEmpty():
        return warehouse.read()
    mark = f"_FROM_{source}"
    if not any(v.complete and mark in files.list_names(warehouse.spark, v.path) for v in taken_out.versions()):
        taken_out.publish_marked(others, mark)
    warehouse.publish(kept.select(*WAREHOUSE_COLUMNS))
    return warehouse.read()
