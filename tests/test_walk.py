"""The catalogue walk: numbered chains, chains in any order, and every way a walk must fail."""

import json

import pytest

from reelhouse import schemas
from reelhouse.operators.catalogue import walk_pages
from reelhouse.operators.responses import latest_responses

# Catalogue addresses made up for the test.
START = "https://pages.example.test/list/1"


def body(next_url, n=1):
    return json.dumps({"next": next_url, "results": [{"name": f"s{i}", "films": []} for i in range(n)]})


def log(spark, rows):
    # Made-up fetch log: (url, attempt, status, body).
    return spark.createDataFrame([(u, a, s, b, None) for u, a, s, b in rows], schemas.FETCH_LOG)


def walk(spark, rows, start=START, prefix="https://pages.example.test/list/"):
    return [tuple(r[:4]) for r in walk_pages(spark, latest_responses(log(spark, rows)), start, prefix).orderBy("position").collect()]


def test_numbered_chain(spark):
    u = [f"https://pages.example.test/list/{i}" for i in range(1, 5)]
    rows = [(u[0], 1, 200, body(u[1])), (u[1], 1, 503, "busy"), (u[1], 2, 200, body(u[2], 2)), (u[2], 1, 200, body(None, 3)), (u[3], 1, 404, "{}")]
    assert walk(spark, rows) == [(1, u[0], u[1], 1), (2, u[1], u[2], 2), (3, u[2], None, 3)]


@pytest.mark.parametrize("prefix", [None, "https://pages.example.test/list/"])
def test_chain_in_any_order_is_walked_by_its_links(spark, prefix):
    names = ["1", "q", "m", "zz", "b", "x7", "k"]
    u = [f"https://pages.example.test/list/{n}" for n in names]
    rows = [(u[i], 1, 200, body(u[i + 1] if i + 1 < len(u) else None)) for i in range(len(u))]
    rows.append(("https://pages.example.test/list/orphan", 1, 200, body(u[3])))
    got = walk(spark, rows, prefix=prefix)
    assert [r[1] for r in got] == u and [r[0] for r in got] == list(range(1, len(u) + 1))


def test_cycle_fails(spark):
    a, b, c = START, "https://pages.example.test/list/b", "https://pages.example.test/list/c"
    rows = [(a, 1, 200, body(b)), (b, 1, 200, body(c)), (c, 1, 200, body(b))]
    with pytest.raises(Exception, match="reached twice"):
        walk(spark, rows)


def test_next_without_response_fails(spark):
    rows = [(START, 1, 200, body("https://pages.example.test/list/2"))]
    with pytest.raises(Exception, match="no response"):
        walk(spark, rows)


def test_reached_error_fails_but_later_errors_do_not(spark):
    u2 = "https://pages.example.test/list/2"
    ok = [(START, 1, 200, body(u2)), (u2, 1, 200, body(None)), ("https://pages.example.test/list/3", 1, 500, "x")]
    assert len(walk(spark, ok)) == 2
    with pytest.raises(Exception, match="final status is not 200"):
        walk(spark, [(START, 1, 200, body(u2)), (u2, 1, None, None)])


def test_body_that_is_not_an_object_fails(spark):
    with pytest.raises(Exception, match="not a JSON object"):
        walk(spark, [(START, 1, 200, '{"next": null, "results": [')])
