"""Key repair, erasure, history, reconciliation and suggestions. All rows are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from reelhouse import schemas
from reelhouse.operators.audience import customer_recommendations
from reelhouse.operators.history import load_reconciliation, version_history
from reelhouse.plans.erasure import NoSourceCustomer, erase_customers
from reelhouse.plans.key_repair import repair_keys
from reelhouse.sources.versioned import VersionedTable

from .scenario import FALCON, HOPE, Scenario, golden_docs, golden_pages, sale

D1, D2, D3 = (dt.date(2020, 1, n) for n in (1, 2, 3))


def held(cust=1, price="1", version=D1, poster=FALCON, film=HOPE, rep=None):
    return (film, None, poster, None if price is None else Decimal(price), rep, None, D3, cust, version)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_repair_keeps_one_whole_row_per_key_and_every_other_row_apart(spark, tmp_path):
    rows = [held(version=D1, price="9"), held(version=D2, price=None, rep="a"), held(version=D2, price="2"), held(version=D2, price="2")]
    rows += [held(cust=None), held(cust=None), held(poster=None), held(poster=FALCON.lower())]
    table = VersionedTable(spark, f"{tmp_path}/dw", schemas.WAREHOUSE)
    table.publish(spark.createDataFrame(rows, schemas.WAREHOUSE))
    apart = VersionedTable(spark, f"{tmp_path}/apart", schemas.TAKEN_OUT)
    kept = bag(repair_keys(table, apart))
    decimal = Decimal("2").quantize(Decimal("1e-18"))
    assert sorted((r[2], r[3], r[8]) for r in kept) == sorted([(FALCON, decimal, D2), (FALCON.lower(), Decimal(1).quantize(decimal), D1)])
    taken = apart.history().drop("version")
    assert kept + bag(taken.drop("reason")) == bag(spark.createDataFrame(rows, schemas.WAREHOUSE))
    assert Counter(r.reason for r in taken.collect()) == {"null_key": 3, "repeated_key": 3}

    assert bag(repair_keys(table, apart)) == kept and len(table.versions()) == 2 and len(apart.versions()) == 1


def test_rerun_after_a_stop_sets_nothing_aside_twice(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, f"{tmp_path}/dw", schemas.WAREHOUSE)
    table.publish(spark.createDataFrame([held(), held(), held(cust=None)], schemas.WAREHOUSE))
    apart = VersionedTable(spark, f"{tmp_path}/apart", schemas.TAKEN_OUT)
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "publish", lambda df: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair_keys(table, apart)
    assert table.read().count() == 3
    assert repair_keys(table, apart).count() == 1 and apart.history().count() == 2


def erasure_tables(spark, folder, sales):
    tables = Scenario(spark, folder).tables(sales, golden_pages(), golden_docs())
    rows = [held(1), held(2), held(2), held(None), held(None)]
    tables.warehouse.publish(spark.createDataFrame([*rows, held(7)], schemas.WAREHOUSE))
    tables.warehouse.publish(spark.createDataFrame(rows, schemas.WAREHOUSE))
    tables.stage.publish(spark.createDataFrame([], schemas.STAGE))
    quarantined = VersionedTable(spark, f"{folder}/quarantined", schemas.QUARANTINED)
    sides = [(D1, "x", None, None, None, cust, None, "no_ship") for cust in (1, 3, 3, None)]
    quarantined.publish(spark.createDataFrame(sides, schemas.QUARANTINED))
    return tables, quarantined


def customers(table):
    return Counter(r.cust_id for r in table.read().collect())


def test_customers_gone_from_the_source_leave_no_copy(spark, tmp_path):
    tables, quarantined = erasure_tables(spark, str(tmp_path), [sale(cust=1), sale(cust=None)])
    for _ in range(2):
        assert erase_customers(tables, quarantined) == []
        assert customers(tables.warehouse) == {1: 1, None: 2} and customers(quarantined) == {1: 1, None: 1}
        assert [v.number for v in tables.warehouse.versions()] == [3] and len(quarantined.versions()) == 1
        assert not tables.stage.exists()


def test_named_customers_are_erased_and_a_lost_source_erases_nobody(spark, tmp_path):
    tables, quarantined = erasure_tables(spark, str(tmp_path), [sale(cust=None)])
    with pytest.raises(NoSourceCustomer):
        erase_customers(tables, quarantined)
    assert len(tables.warehouse.versions()) == 2
    erase_customers(tables, quarantined, spark.createDataFrame([(2,), (None,), (99,)], "cust_id long"))
    assert customers(tables.warehouse) == {1: 1, None: 2} and customers(quarantined) == {1: 1, 3: 2, None: 1}


def test_periods_follow_one_another_and_late_sales_take_their_place(spark):
    stored = spark.createDataFrame([held(version=D3), held(version=D1), held(version=None), held(cust=None)], schemas.WAREHOUSE)
    late = spark.createDataFrame([held(version=D2, price=None, rep="z"), held(version=D2, price="5", rep="a"), held(version=D3)], schemas.WAREHOUSE)
    found = sorted((r.valid_from, r.valid_to, int(r.price), r.sales_rep) for r in version_history(stored, late).collect())
    assert found == [(D1, D2, 1, None), (D2, D3, 5, "a"), (D3, None, 1, None)]
    assert version_history(stored.limit(0), late.limit(0)).isEmpty()


def test_reconciliation_counts_each_fault(spark):
    stored = [held(1, version=D3), held(2, version=D1), held(3, version=D1), held(4), held(None), held(6, version=D3), held(6, version=D1)]
    source = [held(1, version=D1), held(1, version=D3), held(2, version=D2), held(3, version=None), held(5), held(6, version=D1), held(7, poster=None)]
    rows = load_reconciliation(*(spark.createDataFrame(r, schemas.WAREHOUSE) for r in (stored, source))).collect()
    assert {r.poster_content: tuple(r)[2:] for r in rows} == {FALCON: (5, 4, 1, 1, 1), None: (1, 0, 1, 0, 0)}


def test_suggestions_for_owners_of_nearly_everything(spark):
    # Customer 1 has all posters but the least similar one, which stands last in every list.
    baskets = {1: "abcdef", 2: "abcdef", 3: "abcdef", 4: "fg", 5: "g", 6: "g", 7: "h"}
    rows = [held(c, poster=p) for c, posters in baskets.items() for p in posters]
    found = customer_recommendations(spark.createDataFrame(rows, schemas.WAREHOUSE), k=1).collect()
    assert {r.cust_id: (r.rank, r.poster_content, r.because_of) for r in found} == {
        **{c: (1, "g", "f") for c in (1, 2, 3)}, 4: (1, "a", "f"), 5: (1, "f", "g"), 6: (1, "f", "g"),
    }
