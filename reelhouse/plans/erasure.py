"""Erasing customers from everything the loads have stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.operators.joins import materialize
from reelhouse.plans.retention import retire_versions
from reelhouse.plans.sales_by_film import LoadTables
from reelhouse.sources import files
from reelhouse.sources.tables import read_sales
from reelhouse.sources.versioned import VersionedTable


class NoSourceCustomer(RuntimeError):
    """The sales source names no customer, so it can't tell who is gone."""


def erase_customers(tables: LoadTables, quarantined: VersionedTable, cust_ids: DataFrame | None = None) -> list[str]:
    """Remove all rows of some customers from the warehouse and the tables of set-aside sales.

    ``cust_ids`` has a column ``cust_id``; without it, all customers go whom no sale of the
    source names. Then a source without any customer fails the job before anything is
    erased. Rows without a customer always stay, as do repeated rows. A table is published
    anew only if it loses rows.

    Older versions, unfinished ones and stages may hold the same customers, so all of them
    go in every run, which also completes a run that stopped half-way. No load may run
    meanwhile. Only folders that this process wrote are removed: the others that may still
    hold erased customers are returned, for whoever owns them.
    """
    if cust_ids is None:
        # Those who stay are stored, never those who are erased.
        listed = materialize(read_sales(tables.warehouse.spark, tables.sales).select("cust_id").dropna().distinct())
        if listed.isEmpty():
            raise NoSourceCustomer(f"{tables.sales} names no customer; nothing was erased")
        stay, go = "left_semi", "left_anti"
    else:
        listed = cust_ids.select("cust_id").dropna().distinct()
        stay, go = "left_anti", "left_semi"

    side_tables = [quarantined, tables.quarantine]
    for table in [*side_tables, tables.warehouse]:
        if not table.exists():
            continue
        rows = table.read()
        named = rows.where("cust_id is not null")
        if not named.join(listed, "cust_id", go).isEmpty():
            table.publish(rows.where("cust_id is null").unionByName(named.join(listed, "cust_id", stay)))

    left = retire_versions(tables, keep=1)
    for table in side_tables:
        left += table.retire(keep=1)
    replaced = [t.initial for t in (*side_tables, tables.warehouse) if t.initial and t.current()]
    return left + [path for path in replaced if files.exists(tables.warehouse.spark, path)]
