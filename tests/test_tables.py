"""Declared schemas, versioned publishing, and the source's column rules."""

import datetime as dt
from decimal import Decimal

import pytest

from reelhouse import schemas
from reelhouse.operators.joins import materialize
from reelhouse.plans.source_tables import SourceRuleViolation, append_rows, bootstrap_tables
from reelhouse.sources import files
from reelhouse.sources.tables import SchemaMismatch, read_declared, read_sales
from reelhouse.sources.versioned import VersionedTable

# Made-up sale rows.
# A sale made up for the test, with placeholder addresses.
ROW = ("Millennium Falcon", 7, Decimal("2.9"), "buyer@example.com", "rep@example.com", "radio", dt.date(2021, 7, 25), 1)


def test_schema_mismatch_fails_the_read(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "x")], "film_name int, other string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, schemas.WAREHOUSE)


def test_publish_is_all_or_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.EXTRACT)
    first = spark.createDataFrame([("a", Decimal("1"), "r", None, 1, dt.date(2020, 1, 1))], schemas.EXTRACT)
    table.publish(first)
    from pyspark.sql import functions as F

    failing = first.withColumn("poster_content", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        table.publish(failing)
    assert [r[0] for r in table.read().collect()] == ["a"]
    second = first.withColumn("poster_content", F.lit("b"))
    table.publish(second)
    assert [r[0] for r in table.read().collect()] == ["b"]
    assert len([v for v in table.versions() if v.complete]) == 2


def test_drop_publishes_a_tombstone(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), schemas.EXTRACT)
    table.publish(spark.createDataFrame([], schemas.EXTRACT))
    table.drop()
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_keeps_repeats_and_cuts_trailing_blanks(spark, tmp_path):
    path = str(tmp_path / "sales")
    spark.createDataFrame([ROW], schemas.SALES).write.parquet(path)
    padded = ("Millennium Falcon" + " " * 6,) + ROW[1:]
    rows = append_rows(spark, path, [ROW, padded]).collect()
    assert len(rows) == 3
    assert sorted(len(r["poster_content"]) for r in rows) == [17, 17, 18]


@pytest.mark.parametrize("bad", [ROW[:3] + (None,) + ROW[4:], ("x" * 19,) + ROW[1:], ROW[:5] + ("toolong",) + ROW[6:]])
def test_append_rejects_rule_violations_whole(spark, tmp_path, bad):
    path = str(tmp_path / "sales")
    spark.createDataFrame([ROW], schemas.SALES).write.parquet(path)
    with pytest.raises(SourceRuleViolation):
        append_rows(spark, path, [ROW, bad])
    assert read_sales(spark, path).count() == 1


def test_bootstrap_creates_seeds_once(spark, tmp_path):
    sales = str(tmp_path / "sales")
    warehouse = VersionedTable(spark, str(tmp_path / "dw"), schemas.WAREHOUSE)
    assert len(bootstrap_tables(spark, sales, warehouse, [ROW]).collect()) == 1
    assert len(bootstrap_tables(spark, sales, warehouse, [ROW]).collect()) == 1
    assert warehouse.read().count() == 0


def test_writing_tasks_read_a_bounded_part_of_a_table(spark, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    path = str(tmp_path / "t")
    spark.range(0, 16000, 1, 16).write.parquet(path)
    monkeypatch.setattr(files, "SCAN_BYTES", 1 << 12)
    rows = spark.read.parquet(path).select("id", F.spark_partition_id().alias("task"))
    table = VersionedTable(spark, str(tmp_path / "v"), rows.schema)
    table.publish(rows)
    for stored in (materialize(rows), table.read()):
        assert stored.count() == 16000
        assert stored.groupBy("task").count().agg(F.max("count")).first()[0] <= 1000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
