"""The sketch-based reports stay within their stated error of the exact answers."""

import math

import pytest

from reelhouse import jobs
from tests.conftest import duck_over


def test_customer_estimates_within_five_percent(spark, medium_dir):
    got = {r["film_name"]: r["approx_customers"] for r in jobs.approx_customers_per_film(spark, medium_dir).collect()}
    exact = dict(
        duck_over(medium_dir).execute("SELECT film_name, count(DISTINCT cust_id) FROM film_sales_dw GROUP BY film_name").fetchall()
    )
    assert set(got) == set(exact)
    for film, n in exact.items():
        assert abs(got[film] - n) <= max(2, 0.05 * n), film


def test_price_quantiles_within_one_percent_of_rank(spark, medium_dir):
    rows = jobs.approx_price_quantiles(spark, medium_dir).collect()
    con = duck_over(medium_dir)
    prices = {}
    for film, price in con.execute("SELECT film_name, CAST(price AS DOUBLE) FROM film_sales_dw WHERE price IS NOT NULL").fetchall():
        prices.setdefault(film, []).append(price)
    assert {r["film_name"] for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r["film_name"]])
        n = len(values)
        assert r["n_prices"] == n
        for q, est in ((0.5, r["median_price"]), (0.9, r["p90_price"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r["film_name"], q)
            assert min(abs(k - q * n) for k in ranks) <= max(1, math.ceil(0.01 * n)), (r["film_name"], q)


DECADE_EXACT_SQL = """
SELECT CAST(floor(year(date_filmed) / 10) * 10 AS INTEGER) AS decade, count(*), count(DISTINCT film_name),
       count(price), avg(CAST(price AS DOUBLE)), stddev_pop(CAST(price AS DOUBLE))
FROM film_sales_dw WHERE date_filmed IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_decade_summary_exact_columns_and_median_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {r["release_decade"]: r for r in jobs.film_price_by_release_decade(spark, data_dir).collect()}
    con = duck_over(data_dir)
    exact = {r[0]: r[1:] for r in con.execute(DECADE_EXACT_SQL).fetchall()}
    assert set(rows) == set(exact)
    prices = {}
    for decade, price in con.execute(
        "SELECT CAST(floor(year(date_filmed) / 10) * 10 AS INTEGER), CAST(price AS DOUBLE) FROM film_sales_dw"
        " WHERE date_filmed IS NOT NULL AND price IS NOT NULL"
    ).fetchall():
        prices.setdefault(decade, []).append(price)
    for decade, (n_rows, n_films, n_priced, avg, std) in exact.items():
        r = rows[decade]
        assert (r["n_rows"], r["n_films"], r["n_priced"]) == (n_rows, n_films, n_priced), decade
        for got, want in ((r["avg_price"], avg), (r["stddev_price"], std)):
            assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9), decade
        values = sorted(prices.get(decade, []))
        if not values:
            assert r["approx_median_price"] is None
            continue
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["approx_median_price"]]
        assert ranks, decade
        assert min(abs(k - 0.5 * n) for k in ranks) <= max(1, math.ceil(0.01 * n)), decade
