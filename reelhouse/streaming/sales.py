"""Sales arriving as a stream of appended Parquet files.

Each query checkpoints its progress and state in its checkpoint location, so
a stopped query restarts where it left off: the file source remembers which
files it has read, the deduplication and count state is restored, and the
sinks are idempotent per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.enrich import relevant_sales, stage_sales
from reelhouse.operators.extract import distinct_extract, privacy_projection
from reelhouse.operators.joins import bounded_broadcast, materialize
from reelhouse.operators.merge import warehouse_merge
from reelhouse.sources import files
from reelhouse.sources.versioned import CARRIED, VersionedTable


def sales_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales source as a stream with its declared schema.

    ``table`` is a folder, whose new files are read as they arrive, or a single file.
    """
    folder, file_glob = table, "*.parquet"
    if not files.is_folder(spark, table):
        folder, _, file_glob = table.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schemas.SALES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query) -> None:
    """Wait until a query started with the available-now trigger has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_extract(stream: DataFrame, out_path: str, checkpoint: str):
    """Keep the distinct extract current: the first copy of each distinct sale is appended to a table.

    Deduplication has no watermark, so a late sale is still added; its state
    is the set of distinct extract rows seen. The Parquet sink's commit log
    makes each row appear once even when a batch is replayed after a restart.
    """
    extract = privacy_projection(stream).dropDuplicates(list(schemas.EXTRACT_COLUMNS))
    return (
        extract.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def film_memberships(ships: DataFrame) -> DataFrame:
    """Each distinct (ship name, film URL) of the catalogue, however often ships list it."""
    return ships.select(F.col("name").alias("ship_name"), F.explode("films").alias("film_url")).distinct()


def streaming_film_counts(stream: DataFrame, memberships: DataFrame, titles: DataFrame, counts: VersionedTable, checkpoint: str):
    """Keep a running count of sales per film URL; each micro-batch publishes the full counts.

    ``memberships`` is the fixed catalogue (ship_name, film_url), joined to
    the stream by broadcast after a size check (it should be stored);
    ``titles`` maps film URLs to titles. The count
    state lives in the checkpoint, so a restarted query never counts a file
    twice, and a replayed micro-batch publishes the same complete counts again.
    """
    members = bounded_broadcast(memberships)
    joined = stream.join(members, stream["poster_content"].eqNullSafe(members["ship_name"]))
    running = joined.groupBy("film_url").agg(F.count(F.lit(1)).cast("long").alias("n_sales"))
    named = bounded_broadcast(titles.select(F.col("url").alias("film_url"), F.col("title").alias("film_name")))

    def publish(batch: DataFrame, epoch: int) -> None:
        counts.publish(batch.join(named, "film_url", "left").select("film_url", "film_name", "n_sales"))

    return (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def epoch_marker(checkpoint: str) -> str:
    """The start of the names of the markers for batches of the stream that keeps its progress in ``checkpoint``."""
    return f"{CARRIED}{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}_"


def published_epoch(table: VersionedTable, checkpoint: str) -> int:
    """The greatest micro-batch id of a stream already merged into ``table``, or -1.

    Every version carries the markers of the one before it, so the newest has those of all streams.
    """
    marker = epoch_marker(checkpoint)
    return max((int(name[len(marker) :]) for name in table.carried() if name.startswith(marker)), default=-1)


def streaming_merge(
    stream: DataFrame,
    films: DataFrame,
    warehouse: VersionedTable,
    load_date: dt.date,
    checkpoint: str,
    film_dates: DataFrame | None = None,
    films_rows: int | None = None,
):
    """Merge each micro-batch of sales into the warehouse and publish one version per batch.

    ``films`` is the catalogue's (film_url, ship_names, release_date,
    film_name) table. A batch already published (a replay after a failure
    between the publish and the checkpoint commit) is skipped, so no batch is
    merged twice. Batches are told apart by stream, that is by ``checkpoint``, so
    several streams can load one table, one after the other.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        if epoch <= published_epoch(warehouse, checkpoint):
            return
        staged = materialize(relevant_sales(stage_sales(distinct_extract(batch), films, films_rows=films_rows)))
        merged = warehouse_merge(warehouse.read_or_empty(), staged, load_date, film_dates)
        warehouse.publish_marked(merged, f"{epoch_marker(checkpoint)}{epoch}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True).start()
    )
