"""Landing HTTP responses as tables, so each URL is fetched once per run.

Spark may re-run a task or a plan, and a fetch is a side effect, so responses
are written to a landing table first and every later step reads that table.
A transport turns a DataFrame of URLs into fetch-log rows (one per attempt):

* :class:`HttpTransport` fetches on the executors with ``mapInPandas``,
  with a timeout and retries on transport errors, 429 and 5xx;
* :class:`ReplayTransport` answers from an earlier landed log, for reruns
  and offline runs, as a join.

The catalogue is paged, and its start URL carries a page number, so pages
are fetched in parallel waves of numbered pages until a wave holds the page
whose ``next`` is null (or a page past the end). The walk over the landed
pages then checks that the links really form that chain.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.jsonish import has_keys, json_object
from reelhouse.operators.joins import materialize
from reelhouse.operators.responses import latest_responses
from reelhouse.sources import files
from reelhouse.sources.tables import read_fetch_log


class CatalogueTooLong(RuntimeError):
    """The catalogue goes on after the greatest number of pages to fetch."""


RETRY_STATUSES = (429, 500, 502, 503, 504)


def _fetch_one(url: str, timeout: float) -> tuple[int | None, str | None]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError):
        return None, None


def fetch_batches(batches: Iterator[pd.DataFrame], timeout: float, retries: int, backoff: float) -> Iterator[pd.DataFrame]:
    """Fetch each URL of each batch, logging every attempt until a final answer or the retry limit."""
    for batch in batches:
        rows = []
        for url in batch["url"]:
            for attempt in range(1, retries + 2):
                status, body = _fetch_one(url, timeout)
                rows.append((url, attempt, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
                if status is not None and status not in RETRY_STATUSES:
                    break
                time.sleep(backoff * attempt)
        yield pd.DataFrame(rows, columns=["url", "attempt", "status", "body", "fetched_at"])


class HttpTransport:
    """Fetch URLs from the live service on the executors, at most ``partitions`` requests at a time.

    Its attempts are numbered from 1 in each fetch; :func:`land` moves them
    past the attempts a URL already has in the landing log.
    """

    fresh_attempts = True

    def __init__(self, timeout: float = 30.0, retries: int = 3, backoff: float = 1.0, partitions: int = 8):
        self.timeout, self.retries, self.backoff, self.partitions = timeout, retries, backoff, partitions

    def fetch(self, urls: DataFrame) -> DataFrame:
        timeout, retries, backoff = self.timeout, self.retries, self.backoff
        return urls.select("url").repartition(self.partitions).mapInPandas(
            lambda it: fetch_batches(it, timeout, retries, backoff), schemas.FETCH_LOG
        )


class ReplayTransport:
    """Answer from a landed log: every recorded attempt of a URL; a URL never recorded gets no response."""

    fresh_attempts = False

    def __init__(self, log: DataFrame):
        self.log = log

    def fetch(self, urls: DataFrame) -> DataFrame:
        wanted = urls.select("url").distinct()
        recorded = wanted.join(self.log, "url", "inner")
        missing = wanted.join(self.log.select("url"), "url", "left_anti").select(
            "url",
            F.lit(1).alias("attempt"),
            F.lit(None).cast("int").alias("status"),
            F.lit(None).cast("string").alias("body"),
            F.current_timestamp().cast("timestamp_ntz").alias("fetched_at"),
        )
        return recorded.select(*schemas.FETCH_LOG.fieldNames()).unionByName(missing)


def land(urls: DataFrame, transport, log_path: str) -> DataFrame:
    """Fetch ``urls`` once, append the responses to the landing log at ``log_path``, and return them.

    New attempts of a URL already in the log are numbered after its last one,
    so the greatest attempt stays the final response.
    """
    responses = transport.fetch(urls)
    spark = urls.sparkSession
    if getattr(transport, "fresh_attempts", False) and files.exists(spark, log_path):
        prior = read_fetch_log(spark, log_path).groupBy("url").agg(F.max("attempt").alias("prior"))
        responses = responses.join(prior, "url", "left").withColumn(
            "attempt", (F.col("attempt") + F.coalesce(F.col("prior"), F.lit(0))).cast("int")
        )
    responses = materialize(responses.select(*schemas.FETCH_LOG.fieldNames()))
    responses.write.mode("append").parquet(log_path)
    return responses


def land_catalogue(
    spark: SparkSession,
    transport,
    log_path: str,
    page_prefix: str = schemas.CATALOGUE_PAGE_PREFIX,
    first_page: int = 1,
    wave: int = 8,
    max_pages: int = 1_000_000,
) -> DataFrame:
    """Land the catalogue's numbered pages in parallel waves until the last page is in; return the log.

    Each wave looks only at its own responses. A catalogue whose last page is not
    among the first ``max_pages`` fails, since the log would lack the rest.
    """
    page = first_page
    while page < first_page + max_pages:
        urls = spark.range(page, min(page + wave, first_page + max_pages)).select(F.concat(F.lit(page_prefix), F.col("id").cast("string")).alias("url"))
        latest = latest_responses(land(urls, transport, log_path))
        obj = json_object(F.col("body"))
        last = (F.col("status") == 200) & has_keys(obj, "next") & obj["next"].isNull()
        past_end = F.col("status") == 404
        if not latest.where(last | past_end).isEmpty():
            return read_fetch_log(spark, log_path)
        page += wave
    raise CatalogueTooLong(f"the last page is not among the first {max_pages} from {page_prefix}{first_page}")
