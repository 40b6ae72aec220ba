"""The load on small made-up inputs: the golden case and the edge cases of the merge rules."""

import datetime as dt
from decimal import Decimal

import pytest

from reelhouse import schemas
from reelhouse.plans.catalogue import InvalidReleaseDate, NoFilmFound
from tests.scenario import (
    EMPIRE,
    FALCON,
    FILMS,
    FIRST_LOAD,
    HOPE,
    LATER_LOAD,
    SEED_DATE,
    Scenario,
    doc,
    golden_docs,
    golden_pages,
    golden_rows,
    page,
    sale,
    ship,
)


@pytest.fixture
def scenario(spark, tmp_path):
    return Scenario(spark, str(tmp_path))


def test_golden_seed_sale_gives_three_film_rows(scenario):
    rows, _ = scenario.load([sale()])
    assert rows == sorted(golden_rows())


def test_rerun_changes_nothing(scenario):
    rows, _ = scenario.load([sale()], target=golden_rows(), load_date=LATER_LOAD)
    assert rows == sorted(golden_rows())


def test_sales_differing_only_in_quantity_and_email_collapse(scenario):
    rows, _ = scenario.load([sale(), sale(quantity=1, email="OTHER@example.com")])
    assert rows == sorted(golden_rows())


def test_new_customer_adds_rows_and_keeps_old_ones(scenario):
    rows, _ = scenario.load([sale(), sale(cust=2)], target=golden_rows(), load_date=LATER_LOAD)
    assert len(rows) == 6
    assert set(golden_rows()) <= set(rows)
    assert {r[6] for r in rows if r[7] == 2} == {LATER_LOAD}


def test_unmatched_sale_is_quarantined_in_drop_mode(scenario):
    rows, tables = scenario.load([sale(), sale(poster="Tatooine", cust=3)])
    assert rows == sorted(golden_rows())
    rejects = tables.quarantine.read().collect()
    assert [(r["poster_content"], r["reason"]) for r in rejects] == [("Tatooine", "no_ship")]


def test_unmatched_sale_fails_the_strict_mode(scenario):
    with pytest.raises(Exception, match="film_name is NULL"):
        scenario.load([sale(), sale(poster="Tatooine", cust=3)], on_unmatched="error")


def test_strict_mode_fails_and_keeps_the_previous_version(scenario):
    tables = scenario.tables([sale(), sale(poster="Tatooine", cust=3)], golden_pages(), golden_docs(), golden_rows())
    from reelhouse.plans.sales_by_film import sales_by_film_load

    with pytest.raises(Exception):
        sales_by_film_load(scenario.spark, tables, load_date=LATER_LOAD, on_unmatched="error")
    assert sorted(tuple(r) for r in tables.warehouse.read().collect()) == sorted(golden_rows())


def test_null_customer_in_batch_is_blocked_by_its_film_and_poster(scenario):
    rows, _ = scenario.load([sale(), sale(cust=None, price="3.1")], target=golden_rows(), load_date=LATER_LOAD)
    assert rows == sorted(golden_rows())


def test_null_customer_in_target_blocks_new_customers(scenario):
    target = [r[:7] + (None,) + r[8:] for r in golden_rows()]
    rows, _ = scenario.load([sale(cust=2)], target=target, load_date=LATER_LOAD)
    assert rows == sorted(target)


def test_repeat_purchases_insert_duplicate_keys(scenario):
    rows, _ = scenario.load([sale(), sale(price="3.5")])
    assert len(rows) == 6


def test_new_price_on_same_date_is_ignored(scenario):
    rows, _ = scenario.load([sale(price="4.0")], target=golden_rows(), load_date=LATER_LOAD)
    assert rows == sorted(golden_rows())


def test_earlier_version_overwrites_a_newer_one(scenario):
    earlier = SEED_DATE - dt.timedelta(days=3)
    rows, _ = scenario.load([sale(price="4.0", day=earlier)], target=golden_rows(), load_date=LATER_LOAD)
    assert rows == sorted(golden_rows(load=LATER_LOAD, price="4.0", day=earlier))


def test_null_version_never_updates(scenario):
    rows, _ = scenario.load([sale(price="4.0", day=None)], target=golden_rows(), load_date=LATER_LOAD)
    assert rows == sorted(golden_rows())


def test_later_sale_refreshes_and_a_rerun_flips_back(scenario, spark, tmp_path):
    later = SEED_DATE + dt.timedelta(days=5)
    rows, _ = scenario.load([sale(), sale(price="5.0", day=later)], target=golden_rows(), load_date=LATER_LOAD)
    assert rows == sorted(golden_rows(load=LATER_LOAD, price="5.0", day=later))
    again = Scenario(spark, str(tmp_path / "again"))
    rows2, _ = again.load([sale(), sale(price="5.0", day=later)], target=rows, load_date=LATER_LOAD)
    assert rows2 == sorted(golden_rows(load=LATER_LOAD))


def test_latest_of_two_later_versions_wins(scenario):
    d1, d2 = SEED_DATE + dt.timedelta(days=2), SEED_DATE + dt.timedelta(days=9)
    rows, _ = scenario.load([sale(price="5.0", day=d1), sale(price="6.0", day=d2)], target=golden_rows(), load_date=LATER_LOAD)
    assert rows == sorted(golden_rows(load=LATER_LOAD, price="6.0", day=d2))


def test_changed_release_date_corrects_rows_outside_the_batch(scenario):
    docs = [doc(1, release="1977-06-01"), doc(2), doc(3)]
    rows, _ = scenario.load([sale(cust=2)], docs=docs, target=golden_rows(), load_date=LATER_LOAD)
    assert len(rows) == 6
    hope_old = [r for r in rows if r[0] == HOPE and r[7] == 1]
    assert hope_old == [(HOPE, dt.date(1977, 6, 1), FALCON, Decimal("2.9"), "rep@example.com", "radio", LATER_LOAD, 1, SEED_DATE)]
    assert all(r[6] == FIRST_LOAD for r in rows if r[7] == 1 and r[0] != HOPE)


def test_null_stored_release_date_stays_null(scenario):
    target = [r if r[0] != EMPIRE else (r[0], None) + r[2:] for r in golden_rows()]
    rows, _ = scenario.load([sale()], target=target, load_date=LATER_LOAD)
    assert rows == sorted(target)


def test_sales_removed_from_the_source_stay(scenario):
    rows, _ = scenario.load([sale(cust=2)], target=golden_rows(), load_date=LATER_LOAD)
    assert set(golden_rows()) <= set(rows) and len(rows) == 6


def test_film_listed_twice_by_a_ship_repeats_stage_rows(scenario):
    pages = [page(1, [ship(FALCON, [f"{FILMS}1/", f"{FILMS}1/", f"{FILMS}2/", f"{FILMS}3/"])], last=True)]
    rows, _ = scenario.load([sale()], pages=pages)
    assert len(rows) == 4 and sum(r[0] == HOPE for r in rows) == 2


def test_page_without_next_key_fails(scenario):
    pages = [page(1, [ship(FALCON, [f"{FILMS}1/"])], drop_next=True)]
    with pytest.raises(Exception, match="lacks next or results"):
        scenario.load([sale()], pages=pages)


def test_sold_ship_with_null_films_fails(scenario):
    pages = [page(1, [ship(FALCON, None)], last=True)]
    with pytest.raises(Exception, match="films null"):
        scenario.load([sale()], pages=pages)


def test_unsold_ship_with_null_films_is_fine(scenario):
    pages = [page(1, [ship("Tantive IV", None)]), page(2, [ship(FALCON, [f"{FILMS}1/", f"{FILMS}2/", f"{FILMS}3/"])], last=True)]
    rows, _ = scenario.load([sale()], pages=pages)
    assert rows == sorted(golden_rows())


def test_missing_linked_film_fails(scenario):
    with pytest.raises(Exception, match="final status is not 200 for film document"):
        scenario.load([sale()], docs=[doc(1), doc(2), doc(3, status=404)])


def test_linked_page_404_fails(scenario):
    pages = [page(1, [ship(FALCON, [f"{FILMS}1/"])]), (f"{scenario_prefix()}2", 1, 404, '{"detail": "Not found"}', None)]
    with pytest.raises(Exception, match="final status is not 200"):
        scenario.load([sale()], pages=pages)


def scenario_prefix():
    return schemas.CATALOGUE_PAGE_PREFIX


def test_no_matching_poster_fails(scenario):
    with pytest.raises(NoFilmFound):
        scenario.load([sale(poster="millennium falcon")])


def test_overlong_title_fails(scenario):
    with pytest.raises(Exception, match="film_name longer than 200"):
        scenario.load([sale()], docs=[doc(1, title="A" * 201), doc(2), doc(3)])


def test_unknown_release_date_fails(scenario):
    with pytest.raises(InvalidReleaseDate):
        scenario.load([sale()], docs=[doc(1, release="unknown"), doc(2), doc(3)])


def test_stage_is_dropped_after_publish(scenario):
    _, tables = scenario.load([sale()])
    assert tables.stage.current() is None
    assert not tables.stage.exists()


def test_merging_again_changes_nothing(spark):
    from reelhouse.operators.merge import warehouse_merge

    # Made-up batch: one version per key, one date per film.
    batch = spark.createDataFrame(
        [
            (HOPE, dt.date(1977, 5, 25), FALCON, Decimal("2.9"), "rep@example.com", "radio", 1, SEED_DATE),
            (HOPE, dt.date(1977, 5, 25), FALCON, Decimal("3.0"), "rep@example.com", None, 2, SEED_DATE),
            (EMPIRE, dt.date(1980, 5, 17), "Slave I", Decimal("4.0"), None, "web", None, None),
        ],
        "film_name string, date_filmed date, poster_content string, price decimal(38,18), sales_rep string, "
        "promo_code string, cust_id bigint, source_timestamp date",
    )
    target = spark.createDataFrame(golden_rows(), schemas.WAREHOUSE)
    once = warehouse_merge(target, batch, LATER_LOAD)
    once_rows = sorted(tuple(r) for r in once.collect())
    twice = warehouse_merge(spark.createDataFrame(once_rows, schemas.WAREHOUSE), batch, LATER_LOAD)
    assert sorted(tuple(r) for r in twice.collect()) == once_rows
