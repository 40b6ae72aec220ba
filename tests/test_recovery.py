"""Rebuilding the warehouse, loading quarantined sales and retiring versions. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from reelhouse import schemas
from reelhouse.plans.backfill import warehouse_backfill
from reelhouse.plans.catalogue import NoFilmFound
from reelhouse.plans.quarantine import quarantine_reload, repair_names
from reelhouse.plans.retention import retire_versions
from reelhouse.sources import files
from reelhouse.sources.versioned import VersionedTable

from .scenario import FALCON, FILMS, Scenario, golden_docs, golden_pages, golden_rows, page, sale, ship

DATES = [dt.date(2019, 12, 31), dt.date(2020, 12, 31), dt.date(2021, 12, 31)]
SALES = [
    sale(cust=1, day=dt.date(2019, 5, 1), price="1"),
    sale(cust=1, day=dt.date(2020, 5, 1), price="2"),  # refreshes the row, adds none
    sale(cust=2, day=None),
    sale(cust=None, day=dt.date(2020, 6, 1)),  # blocks every later customer of its films
    sale(cust=3, day=dt.date(2021, 2, 1)),
    sale(poster="CR90 corvette", cust=3, day=dt.date(2022, 2, 1)),  # after the last date, which takes all sales
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_backfill_equals_the_loads_run_one_by_one(spark, tmp_path):
    table = []
    for date in DATES:
        known = [s for s in SALES if date == DATES[-1] or s[6] is None or s[6] <= date]
        table, _ = Scenario(spark, f"{tmp_path}/{date}").load(known, target=table, load_date=date)
    old = golden_rows(cust=99)
    tables = Scenario(spark, f"{tmp_path}/whole").tables(SALES, golden_pages(), golden_docs(), old)
    assert rows_of(warehouse_backfill(spark, tables, DATES)) == sorted(table, key=str)
    assert len(tables.warehouse.versions()) == 1


def test_failed_backfill_leaves_the_old_table(spark, tmp_path):
    old = golden_rows(cust=99)
    tables = Scenario(spark, str(tmp_path)).tables(SALES, golden_pages(), golden_docs(), old)
    with pytest.raises(NoFilmFound):
        warehouse_backfill(spark, _only(spark, tmp_path, tables, SALES[3:]), DATES)
    with pytest.raises(ValueError):
        warehouse_backfill(spark, tables, DATES[::-1])
    assert rows_of(tables.warehouse.read()) == sorted(old, key=str)


def _only(spark, tmp_path, tables, sales):
    """The same tables over other sales."""
    other = Scenario(spark, f"{tmp_path}/other").tables(sales, golden_pages(), golden_docs())
    return type(tables)(**{**vars(other), "warehouse": tables.warehouse})


def test_names_are_repaired_only_when_one_ship_matches(spark):
    names = spark.createDataFrame([("Alpha",), ("alpha ",), ("Beta",), ("Beta",), (" Gamma",), ("GAMMA",)], "name string")
    posters = ["Alpha", "ALPHA", "beta", " BETA ", "GAMMA", "gamma", "\tBeta", None]
    rows = spark.createDataFrame([(p,) for p in posters], "poster_content string")
    found = {r.poster_content: (r.ship_name, r.repaired) for r in repair_names(rows, names).collect()}
    assert found == {
        "Alpha": ("Alpha", True),
        "ALPHA": (None, False),
        "beta": ("Beta", True),
        " BETA ": ("Beta", True),
        "GAMMA": ("GAMMA", True),
        "gamma": (None, False),
        "\tBeta": (None, False),
        None: (None, False),
    }
    with_null = names.union(spark.createDataFrame([(None,)], "name string"))
    assert {r.poster_content: r.repaired for r in repair_names(rows, with_null).collect()}[None]


def test_reload_inserts_repaired_sales_and_keeps_the_rest(spark, tmp_path):
    def held(poster, cust, load=2, price="5"):
        day = dt.date(2020, 1, 1)
        return (dt.date(2021, load, 1), poster, Decimal(price), "rep@example.com", None, cust, day, "no_ship")

    loaded = [held(FALCON.upper(), 7), held(f" {FALCON}", 7), held(FALCON.lower(), 1)]
    rest = [held("Nobody", 8), held("no films", 8), held(None, 8), held("twin", 8), held(FALCON.upper(), 9, load=1)]
    pages = [
        page(1, [ship("No Films", []), ship("Twin", [f"{FILMS}1/"]), ship("TWIN", [f"{FILMS}1/"])]),
        page(2, [ship(FALCON, [f"{FILMS}{n}/" for n in (1, 2, 3)])], last=True),
    ]
    scenario = Scenario(spark, str(tmp_path))
    tables = scenario.tables([], pages, golden_docs(), golden_rows(cust=1))
    initial = scenario.write("quarantined", loaded + rest, schemas.QUARANTINED)
    quarantined = VersionedTable(spark, f"{tmp_path}/run/quarantined", schemas.QUARANTINED, initial=initial)
    date = dt.date(2022, 1, 1)
    result = rows_of(quarantine_reload(spark, tables, quarantined, date))
    new = [(film, day, poster, Decimal("5"), rep, None, date, 7, dt.date(2020, 1, 1)) for film, day, poster, _, rep, *_ in golden_rows()]
    assert result == sorted(golden_rows(cust=1) + new, key=str)
    assert rows_of(quarantined.read()) == sorted(rest, key=str)
    assert rows_of(quarantine_reload(spark, tables, quarantined, date)) == result
    assert rows_of(quarantined.read()) == sorted(rest, key=str)


def test_retired_versions_go_and_a_second_run_changes_nothing(spark, tmp_path):
    tables = Scenario(spark, str(tmp_path)).tables([], golden_pages(), golden_docs())
    for cust in range(4):
        tables.warehouse.publish(spark.createDataFrame(golden_rows(cust=cust), schemas.WAREHOUSE))
    _, unfinished = tables.warehouse._next_path()
    tables.warehouse.read().write.parquet(unfinished)
    tables.stage.publish(spark.createDataFrame([], schemas.STAGE))
    for _ in range(2):
        assert retire_versions(tables, keep=2) == []
        assert [(v.number, v.complete) for v in tables.warehouse.versions()] == [(3, True), (4, True)]
        assert {(r.version, r.cust_id) for r in tables.warehouse.history().collect()} == {(3, 2), (4, 3)}
        assert not tables.stage.exists()
    with pytest.raises(ValueError):
        retire_versions(tables, keep=0)


def test_versions_of_other_runs_are_named_but_not_removed(spark, tmp_path, monkeypatch):
    tables = Scenario(spark, str(tmp_path)).tables([], golden_pages(), golden_docs())
    for cust in range(2):
        tables.warehouse.publish(spark.createDataFrame(golden_rows(cust=cust), schemas.WAREHOUSE))
    oldest = tables.warehouse.versions()[0].path
    monkeypatch.setattr(files, "_own", set())
    assert retire_versions(tables, keep=1) == [oldest]
    assert len(tables.warehouse.versions()) == 2
    with pytest.raises(PermissionError):
        files.remove_own(spark, oldest)
