"""The streaming extract and counts over files that arrive one by one, with a restart."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.operators.extract import distinct_extract
from reelhouse.sources.versioned import VersionedTable
from reelhouse.streaming.sales import (
    published_epoch,
    run_available,
    sales_stream,
    streaming_extract,
    streaming_film_counts,
    streaming_merge,
)


def sales_rows(n, offset=0):
    # Made-up sales; every third row repeats an earlier one, and one is late.
    rows = []
    for i in range(n):
        k = (i + offset) % max(1, n - n // 3)
        day = dt.date(2015, 1, 1) if i == n - 1 else dt.date(2021, 1, 1 + k % 28)
        rows.append((f"ship-{k % 5}", 1 + i % 3, Decimal(k) / 4, f"c{i}@example.com", "rep@example.com", None, day, k % 7))
    return rows


def test_stream_extract_equals_batch_extract_across_restarts(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first, second = sales_rows(30), sales_rows(30, offset=11)
    spark.createDataFrame(first, schemas.SALES).write.mode("append").parquet(source)
    run_available(streaming_extract(sales_stream(spark, source), out, ckpt))
    spark.createDataFrame(second, schemas.SALES).write.mode("append").parquet(source)
    spark.createDataFrame(first[:5], schemas.SALES).write.mode("append").parquet(source)
    run_available(streaming_extract(sales_stream(spark, source), out, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in distinct_extract(spark.createDataFrame(first + second, schemas.SALES)).collect())
    assert got == want


def stored_both_ways(spark, folder, rows):
    """The same sales as one file and as a folder of several."""
    table = f"{folder}/table"
    spark.createDataFrame(rows, schemas.SALES).repartition(3).write.parquet(table)
    spark.createDataFrame(rows, schemas.SALES).coalesce(1).write.parquet(f"{folder}/one")
    (part,) = [n for n in os.listdir(f"{folder}/one") if n.endswith(".parquet")]
    return {"file": f"{folder}/one/{part}", "folder": table}


def test_streams_read_single_files_and_folders_alike(spark, tmp_path):
    members = spark.createDataFrame([("ship-1", "u1"), ("ship-2", "u1"), ("ship-2", "u2")], "ship_name string, film_url string")
    titles = spark.createDataFrame([("u1", "One")], "url string, title string")
    extracts, counts = [], []
    for kind, path in stored_both_ways(spark, str(tmp_path), sales_rows(40)).items():
        run = str(tmp_path / kind)
        run_available(streaming_extract(sales_stream(spark, path), f"{run}/out", f"{run}/a"))
        extracts.append(sorted(map(tuple, spark.read.parquet(f"{run}/out").collect()), key=str))
        table = VersionedTable(spark, f"{run}/counts", T.StructType.fromDDL("film_url string, film_name string, n_sales long"))
        run_available(streaming_film_counts(sales_stream(spark, path), members, titles, table, f"{run}/b"))
        counts.append(sorted(map(tuple, table.read().collect()), key=str))
    assert extracts[0] == extracts[1] and extracts[0]
    by_ship = Counter(r[0] for r in sales_rows(40))
    assert counts[0] == counts[1] == [("u1", "One", by_ship["ship-1"] + by_ship["ship-2"]), ("u2", None, by_ship["ship-2"])]


def test_two_streams_merge_into_one_warehouse_and_a_replay_adds_nothing(spark, tmp_path):
    day = dt.date(2021, 7, 1)
    films = spark.createDataFrame([("u1", "ship-1", "1977-05-25", "One")], "film_url string, ship_names string, release_date string, film_name string")
    warehouse = VersionedTable(spark, str(tmp_path / "dw"), schemas.WAREHOUSE)

    def load(source, rows, checkpoint):
        spark.createDataFrame(rows, schemas.SALES).coalesce(1).write.mode("append").parquet(str(tmp_path / source))
        stream = sales_stream(spark, str(tmp_path / source), max_files_per_trigger=1)
        run_available(streaming_merge(stream, films, warehouse, day, str(tmp_path / checkpoint)))
        return sorted(r.cust_id for r in warehouse.read().collect())

    def bought(customer):
        return ("ship-1", 1, Decimal(3), "c@example.com", "rep@example.com", None, day, customer)

    assert load("first", [bought(1)], "a") == [1]
    assert load("first", [bought(2)], "a") == [1, 2]
    assert load("second", [bought(3)], "b") == [1, 2, 3]
    merged = len(warehouse.versions())
    assert published_epoch(warehouse, str(tmp_path / "a")) == 1
    # The commit of the last batch is missing, as after a failure right before it.
    for name in os.listdir(tmp_path / "a" / "commits"):
        if name.strip(".").startswith("1"):
            os.remove(tmp_path / "a" / "commits" / name)
    run_available(streaming_merge(sales_stream(spark, str(tmp_path / "first")), films, warehouse, day, str(tmp_path / "a")))
    assert len(warehouse.versions()) == merged
