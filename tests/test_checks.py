"""Checks on made-up responses and rows that break each rule."""

import json

import pytest

from reelhouse import schemas
from reelhouse.operators.catalogue import ok_documents
from reelhouse.operators.responses import latest_responses
from reelhouse.plans.film_catalog import film_catalog_load
from reelhouse.operators.film_list import DuplicateFilm
from reelhouse.sources.versioned import VersionedTable
from tests.scenario import  Scenario, doc, golden_pages, sale

P = schemas.CATALOGUE_PAGE_PREFIX


def log(spark, rows):
    # Made-up fetch log rows: (url, attempt, status, body).
    return spark.createDataFrame([(u, a, s, b, None) for u, a, s, b in rows], schemas.FETCH_LOG)


def test_film_list_rejects_two_films_with_one_title(spark, tmp_path):
    scenario = Scenario(spark, str(tmp_path))
    docs = [doc(1), doc(2, title="A New Hope"), doc(3)]
    tables = scenario.tables([sale()], golden_pages(), docs)
    register = VersionedTable(spark, str(tmp_path / "register"), schemas.FILM_REGISTER)
    with pytest.raises(DuplicateFilm):
        film_catalog_load(spark, tables.sales, tables.ship_pages, tables.film_docs, register)
    assert not register.exists()
