"""Small made-up inputs for the load: sales, catalogue pages, film documents and a target.

Everything here is invented for the tests: the sales, the buyer and staff
addresses, and the catalogue and film responses.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from decimal import Decimal

from reelhouse import schemas
from reelhouse.plans.sales_by_film import LoadTables, sales_by_film_load

PREFIX = schemas.CATALOGUE_PAGE_PREFIX
FILMS = "https://starships.catalogue.test/api/films/"
FALCON = "Millennium Falcon"
HOPE, EMPIRE, JEDI = "A New Hope", "The Empire Strikes Back", "Return of the Jedi"
RELEASES = {1: (HOPE, "1977-05-25"), 2: (EMPIRE, "1980-05-17"), 3: (JEDI, "1983-05-25")}
SEED_DATE = dt.date(2021, 7, 25)
FIRST_LOAD = dt.date(2021, 7, 26)
LATER_LOAD = dt.date(2021, 8, 1)
STAMP = dt.datetime(2022, 1, 1, 0, 0, 0)


def sale(poster=FALCON, price="2.9", cust=1, day=SEED_DATE, quantity=7, email="buyer@example.com", rep="rep@example.com", promo="radio"):
    return (poster, quantity, None if price is None else Decimal(price), email, rep, promo, day, cust)


def ship(name, films, **extra):
    return {"name": name, "films": films, "url": f"https://starships.catalogue.test/api/starships/{uuid.uuid4().hex[:6]}/", **extra}


def page(number, ships, last=False, drop_next=False):
    body = {"count": 2, "previous": None, "results": ships}
    if not drop_next:
        body["next"] = None if last else f"{PREFIX}{number + 1}"
    return (f"{PREFIX}{number}", 1, 200, json.dumps(body), STAMP)


def golden_pages(films=(1, 2, 3)):
    return [
        page(1, [ship("CR90 corvette", [f"{FILMS}1/"])]),
        page(2, [ship(FALCON, [f"{FILMS}{n}/" for n in films])], last=True),
    ]


def doc(number, title=None, release=None, status=200):
    default_title, default_release = RELEASES.get(number, (f"Film {number}", "2000-01-01"))
    body = {"title": title or default_title, "episode_id": number, "release_date": release or default_release}
    return (f"{FILMS}{number}/", 1, status, json.dumps(body), STAMP)


def golden_docs():
    return [doc(1), doc(2), doc(3)]


def golden_rows(load=FIRST_LOAD, cust=1, price="2.9", day=SEED_DATE):
    return [
        (title, dt.date.fromisoformat(release), FALCON, Decimal(price), "rep@example.com", "radio", load, cust, day)
        for title, release in RELEASES.values()
    ]


class Scenario:
    """Writes the made-up tables to a fresh folder and runs the load over them."""

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder

    def write(self, name: str, rows, schema) -> str:
        path = f"{self.folder}/{name}"
        self.spark.createDataFrame(rows, schema).write.mode("errorifexists").parquet(path)
        return path

    def tables(self, sales, pages, docs, target=None) -> LoadTables:
        sales_path = self.write("poster_sales", sales, schemas.SALES)
        pages_path = self.write("ship_pages", pages, schemas.FETCH_LOG)
        docs_path = self.write("film_docs", docs, schemas.FETCH_LOG)
        target_path = self.write("film_sales_dw", target, schemas.WAREHOUSE) if target is not None else None
        return LoadTables.under(self.spark, f"{self.folder}/run", sales_path, pages_path, docs_path, warehouse_initial=target_path)

    def load(self, sales, pages=None, docs=None, target=None, load_date=FIRST_LOAD, on_unmatched="drop"):
        tables = self.tables(sales, pages or golden_pages(), docs or golden_docs(), target)
        result = sales_by_film_load(self.spark, tables, load_date=load_date, on_unmatched=on_unmatched)
        return sorted(tuple(r) for r in result.collect()), tables
