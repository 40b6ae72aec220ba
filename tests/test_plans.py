"""Plans: emails never reach the scan, and the load stays inside the JVM."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse import jobs, schemas
from reelhouse.operators import history, joins
from reelhouse.operators.extract import distinct_extract
from reelhouse.operators.joins import materialize
from reelhouse.operators.merge import merge_flagged
from reelhouse.sources.tables import read_sales


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_never_reads_email_or_quantity(spark, small_dir):
    plan = distinct_extract(read_sales(spark, f"{small_dir}/poster_sales.parquet"))._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "email" not in schema and "quantity" not in schema and "poster_content" in schema


def test_merge_has_no_python_and_no_nested_loop(spark, small_dir):
    df = jobs.warehouse_merge(spark, small_dir)
    df.collect()
    plan = executed(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "NestedLoop" not in plan


def test_stage_join_broadcasts_the_film_pairs(spark, small_dir):
    df = jobs.outer_join_sales(spark, small_dir)
    from reelhouse.operators.enrich import stage_sales
    from reelhouse.operators.extract import distinct_extract as extract
    from reelhouse.plans.catalogue import build_catalogue
    from reelhouse.operators.extract import distinct_posters

    sales = read_sales(spark, f"{small_dir}/poster_sales.parquet")
    cat = build_catalogue(spark, distinct_posters(sales), jobs._pages(spark, small_dir), jobs._docs(spark, small_dir))
    plan = stage_sales(extract(sales), cat.films)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and df.count() > 0


def test_merge_shuffles_the_table_and_the_batch_once(spark):
    day = dt.date(2024, 1, 1)
    sales = [("A", day, "ship", None, "rep", "x", c, day) for c in range(3)]
    batch = spark.createDataFrame(sales, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.WAREHOUSE if f.name != "timestamp"))
    target = batch.limit(1).withColumn("timestamp", F.lit(day)).select(*schemas.WAREHOUSE_COLUMNS)
    merged = merge_flagged(materialize(target), batch, day)
    assert merged.count() == 3
    assert executed(merged).count("Exchange hashpartitioning") == 1


def test_tasks_of_the_merge_stay_small_and_sort_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    day = dt.date(2024, 1, 1)
    target = materialize(spark.createDataFrame([("A", day, "ship", None, "rep", "x", day, c, day) for c in range(5)], schemas.WAREHOUSE))
    plan = executed(merge_flagged(target, target.drop("timestamp"), day))
    assert plan.count("Sort [") == 1
    assert plan.count("Exchange hashpartitioning") == plan.count(", 7), REPARTITION_BY_NUM") == 1


def test_distinct_and_history_shuffle_once_into_small_tasks(spark, small_dir, monkeypatch):
    sales = read_sales(spark, f"{small_dir}/poster_sales.parquet")
    monkeypatch.setattr(joins, "TASK_ROWS", sales.count() // 5)
    warehouse = jobs.table_scan(spark, small_dir).limit(10)
    for plan in executed(distinct_extract(sales)), executed(history.version_history(warehouse, warehouse)):
        assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 1
    assert distinct_extract(sales).rdd.getNumPartitions() > 5
