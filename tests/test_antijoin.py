"""The NULL-aware anti join equals SQL ``NOT IN`` on small inputs full of NULLs and repeats."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.operators.antijoin import null_aware_anti_join, null_aware_not_in
from tests.conftest import as_bag

VALUE = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
CUST = st.one_of(st.none(), st.integers(min_value=1, max_value=3))
ROW = st.tuples(VALUE, VALUE, CUST)
SCHEMA = "f string, p string, c bigint"


def sql_not_in(spark, left, right):
    spark.createDataFrame(left, SCHEMA).createOrReplaceTempView("l")
    spark.createDataFrame(right, SCHEMA).createOrReplaceTempView("r")
    return spark.sql("SELECT * FROM l WHERE (f, p, c) NOT IN (SELECT f, p, c FROM r)").collect()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=8), st.lists(ROW, max_size=6))
def test_composite_matches_sql_not_in(spark, left, right):
    got = null_aware_anti_join(
        spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ["f", "p", "c"]
    ).collect()
    assert as_bag(got) == as_bag(sql_not_in(spark, left, right))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VALUE, max_size=6), st.lists(VALUE, max_size=5))
def test_single_column_matches_sql_not_in(spark, left, right):
    spark.createDataFrame([(v,) for v in left], "f string").createOrReplaceTempView("l1")
    spark.createDataFrame([(v,) for v in right], "f string").createOrReplaceTempView("r1")
    want = spark.sql("SELECT * FROM l1 WHERE f NOT IN (SELECT f FROM r1)").collect()
    got = null_aware_not_in(spark.table("l1"), spark.table("r1"), "f").collect()
    assert as_bag(got) == as_bag(want)


def test_bulk_rows_use_an_equi_join_not_a_nested_loop(spark):
    left = spark.createDataFrame([("a", "b", 1), ("a", None, 2)], SCHEMA)
    right = spark.createDataFrame([("a", "b", None), ("x", "y", 3)], SCHEMA)
    plan = null_aware_anti_join(left, right, ["f", "p", "c"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
