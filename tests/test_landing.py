"""Landing pages in waves and documents once, answered from a recorded log."""

import json

from reelhouse import schemas
from reelhouse.operators.responses import latest_responses
from reelhouse.sources.landing import ReplayTransport, land, land_catalogue
from reelhouse.sources.tables import read_fetch_log

# Catalogue addresses made up for the test.
P = "https://pages.example.test/list/"


def recorded(spark, n_pages):
    # Made-up recorded responses: n pages linked in order, a retried page and a 404 past the end.
    rows = []
    for i in range(1, n_pages + 1):
        body = json.dumps({"next": f"{P}{i + 1}" if i < n_pages else None, "results": []})
        rows.append((f"{P}{i}", 1, 200, body, None))
    rows.append((f"{P}2", 0, 503, "busy", None))
    rows.append((f"{P}{n_pages + 1}", 1, 404, "{}", None))
    return spark.createDataFrame(rows, schemas.FETCH_LOG)


def test_waves_stop_after_the_last_page(spark, tmp_path):
    log_path = str(tmp_path / "pages")
    landed = land_catalogue(spark, ReplayTransport(recorded(spark, 11)), log_path, page_prefix=P, wave=4)
    urls = {r["url"] for r in latest_responses(landed).collect()}
    assert {f"{P}{i}" for i in range(1, 12)} <= urls
    assert max(int(u.rsplit("/", 1)[1]) for u in urls) == 12
    assert landed.where("url = '%s2' and status = 503" % P).count() == 1


def test_documents_are_landed_once_and_unknown_urls_get_no_response(spark, tmp_path):
    log_path = str(tmp_path / "docs")
    urls = spark.createDataFrame([(f"{P}1",), (f"{P}1",), ("https://elsewhere.example.test/x",)], "url string")
    land(urls, ReplayTransport(recorded(spark, 3)), log_path)
    rows = read_fetch_log(spark, log_path).collect()
    assert sorted((r["url"], r["status"]) for r in rows) == [("https://elsewhere.example.test/x", None), (f"{P}1", 200)]


class CountingTransport:
    """Made-up transport: every URL answers 200 on its first attempt of each fetch."""

    fresh_attempts = True

    def fetch(self, urls):
        from pyspark.sql import functions as F

        return urls.select(
            "url",
            F.lit(1).alias("attempt"),
            F.lit(200).alias("status"),
            F.lit("{}").alias("body"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        )


def test_fresh_attempts_continue_the_log(spark, tmp_path):
    log_path = str(tmp_path / "log")
    urls = spark.createDataFrame([(f"{P}1",)], "url string")
    land(urls, CountingTransport(), log_path)
    land(urls, CountingTransport(), log_path)
    assert sorted(r["attempt"] for r in read_fetch_log(spark, log_path).collect()) == [1, 2]
