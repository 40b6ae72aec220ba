"""Bad input stops a job, whatever its caller reads of the result. All rows are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import catalogue
from reelhouse.operators.merge import load_counts, merge_flagged
from reelhouse.operators.responses import latest_responses
from reelhouse.sources.landing import CatalogueTooLong, ReplayTransport, land_catalogue
from reelhouse.sources.tables import SchemaMismatch, read_declared
from tests.scenario import FALCON, FILMS, PREFIX, Scenario, golden_docs, page, sale, ship
from tests.test_landing import P, recorded

BAD_SHIPS = ["a name", None, {"name": "No films"}, {"films": []}]


def listings(spark, ships):
    log = spark.createDataFrame([page(1, ships, last=True)], schemas.FETCH_LOG)
    return catalogue.ship_listings(catalogue.walk_pages(spark, latest_responses(log), f"{PREFIX}1"))


@pytest.mark.parametrize("bad", BAD_SHIPS, ids=str)
def test_a_bad_ship_fails_the_page_and_publishes_nothing(spark, tmp_path, bad):
    for read in (lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("name").collect()):
        with pytest.raises(Exception, match="lacks name or films"):
            read(listings(spark, [ship("CR90 corvette", []), bad]))
    scenario = Scenario(spark, str(tmp_path))
    tables = scenario.tables([sale()], [page(1, [ship(FALCON, [f"{FILMS}1/"]), bad], last=True)], golden_docs())
    from reelhouse.plans.sales_by_film import sales_by_film_load

    with pytest.raises(Exception, match="lacks name or films"):
        sales_by_film_load(spark, tables)
    assert tables.warehouse.read().isEmpty()


def test_unsold_ships_may_list_films_null(spark, tmp_path):
    pages = [page(1, [ship("Unsold", None), ship(FALCON, [f"{FILMS}1/"])], last=True)]
    rows, _ = Scenario(spark, str(tmp_path)).load([sale()], pages)
    assert len(rows) == 1
    ships = listings(spark, [ship("Unsold", None), ship(FALCON, [f"{FILMS}1/"])])
    posters = spark.createDataFrame([(FALCON,)], "poster_content string")
    assert catalogue.sold_ships(ships, posters).count() == 1


def test_warehouse_rules_hold_for_counts_too(spark):
    day = dt.date(2021, 1, 1)
    batch = spark.createDataFrame(
        [("x" * 201, day, "Ship", Decimal(1), "r", None, 1, day)],
        "film_name string, date_filmed date, poster_content string, price decimal(38,18), sales_rep string, promo_code string, cust_id long, source_timestamp date",
    )
    target = spark.createDataFrame([], schemas.WAREHOUSE)
    merged = merge_flagged(target, batch, day)
    for read in (lambda: merged.collect(), lambda: merged.count(), lambda: load_counts(batch, merged).collect()):
        with pytest.raises(Exception, match="longer than"):
            read()


def test_a_later_file_of_another_schema_fails_the_read(spark, tmp_path):
    path = str(tmp_path / "t")
    good = spark.createDataFrame([], schemas.WAREHOUSE)
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE])
    row.write.parquet(path)
    row.write.mode("append").parquet(path)
    assert read_declared(spark, path, good.schema).count() == 2
    for k, odd in enumerate((row.drop("promo_code"), row.withColumn("cust_id", F.lit(None).cast("int")))):
        other = f"{path}-{k}"
        row.write.parquet(other)
        odd.write.mode("append").parquet(other)
        with pytest.raises(SchemaMismatch):
            read_declared(spark, other, schemas.WAREHOUSE)


def test_landing_fails_when_the_catalogue_is_longer_than_allowed(spark, tmp_path):
    with pytest.raises(CatalogueTooLong):
        land_catalogue(spark, ReplayTransport(recorded(spark, 11)), str(tmp_path / "a"), page_prefix=P, wave=4, max_pages=10)
    log = land_catalogue(spark, ReplayTransport(recorded(spark, 11)), str(tmp_path / "b"), page_prefix=P, wave=4, max_pages=11)
    assert log.select("url").distinct().count() == 11
