"""The paged starship catalogue and the film documents, as Spark tables.

The catalogue is a chain of JSON pages linked by ``next``. Walking it one
page at a time is a sequential pointer chase. When the pages are numbered
and linked in order, one aggregate proves the chain; otherwise the walk ranks
the chain with pointer jumping: it builds the 2^k-th successor of every page
in O(log n) joins, then expands the positions reached from the first page,
one bit of the position per join. All of it runs as Spark jobs over the
landed responses; only counts and page numbers reach the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.guards import fail_if
from reelhouse.functions.jsonish import has_keys, json_array_of_objects, json_object, json_strings
from reelhouse.operators.joins import BROADCAST_ROWS, bounded_broadcast, materialize
from reelhouse.schemas import CATALOGUE_PAGE_PREFIX


def page_nodes(latest_pages: DataFrame) -> DataFrame:
    """Each page's final response with its parsed ``next`` and ``results``."""
    obj = json_object(F.col("body"))
    return latest_pages.select(
        "url",
        "status",
        F.when(F.col("status") == 200, obj).alias("obj"),
    ).select(
        "url",
        "status",
        F.col("obj").isNotNull().alias("is_object"),
        F.coalesce(has_keys(F.col("obj"), "next", "results"), F.lit(False)).alias("has_keys"),
        F.col("obj")["next"].alias("next_url"),
        F.col("obj")["results"].alias("results"),
        F.json_array_length(F.col("obj")["results"]).cast("int").alias("n_ships"),
    )


def _numbered_chain(nodes: DataFrame, start_url: str, prefix: str | None) -> tuple[int, DataFrame | None]:
    """The page count, and the walk when the pages link to one another in page-number order.

    Most catalogues number their pages and link page p to page p + 1. That
    guess is checked exactly with one aggregate over the stored pages: the
    page numbers present must be 1, 2, ..., max without a gap, the first page
    whose ``next`` is null is L, and no page before L may be invalid or link
    elsewhere. Then following the links from page 1 visits exactly pages 1 to
    L, and no pointer jumping is needed. The walk is None when the guess fails.
    """
    if prefix is None or start_url != f"{prefix}1":
        return nodes.count(), None
    number = F.regexp_extract(F.col("url"), "^" + re.escape(prefix) + "([1-9][0-9]{0,17})$", 1)
    numbered = nodes.withColumn("p", F.when(number != "", number.cast("long")))
    ok = F.col("is_object") & F.col("has_keys") & F.col("n_ships").isNotNull()
    expected = F.concat(F.lit(prefix), (F.col("p") + 1).cast("string"))
    end = ok & F.col("next_url").isNull()
    breaks = F.col("p").isNotNull() & ~end & ~(ok & (F.col("next_url") == expected))
    facts = numbered.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("p").alias("numbered"),
        F.min("p").alias("lo"),
        F.max("p").alias("hi"),
        F.min(F.when(end, F.col("p"))).alias("last"),
        F.min(F.when(breaks, F.col("p"))).alias("first_break"),
    ).first()
    last = facts["last"]
    contiguous = facts["numbered"] > 0 and facts["lo"] == 1 and facts["hi"] == facts["numbered"]
    if last is None or not contiguous or (facts["first_break"] is not None and facts["first_break"] < last):
        return facts["n"], None
    return facts["n"], numbered.where(F.col("p").between(1, last)).select("url", (F.col("p") - 1).alias("offset"))


def _jumped_chain(spark: SparkSession, nodes: DataFrame, n_pages: int, start_url: str) -> DataFrame:
    """The (url, offset) pairs reached from ``start_url``, by pointer jumping over the links."""
    levels = max(1, n_pages.bit_length())
    # Every successor table has at most one row per page, so the page count bounds them all.
    small = F.broadcast if n_pages <= BROADCAST_ROWS else (lambda df: df)
    good = nodes.where(F.col("is_object") & F.col("has_keys") & F.col("next_url").isNotNull())
    jumps = [materialize(good.select(F.col("url").alias("src"), F.col("next_url").alias("dst")))]
    for _ in range(1, levels):
        prev = jumps[-1]
        a, b = prev.alias("a"), small(prev).alias("b")
        jumps.append(materialize(a.join(b, F.col("a.dst") == F.col("b.src")).select("a.src", "b.dst")))

    reached = spark.createDataFrame([(start_url, 0)], "url string, offset long")
    for level in reversed(range(levels)):
        step = small(jumps[level])
        here = F.struct(F.col("url"), F.col("offset"))
        there = F.when(F.col("dst").isNotNull(), F.struct(F.col("dst").alias("url"), (F.col("offset") + (1 << level)).alias("offset")))
        reached = (
            reached.join(step, reached.url == step.src, "left")
            .select(F.explode(F.array_compact(F.array(here, there))).alias("r"))
            .select("r.url", "r.offset")
        )
    return reached


def walk_pages(spark: SparkSession, latest_pages: DataFrame, start_url: str, page_prefix: str | None = CATALOGUE_PAGE_PREFIX) -> DataFrame:
    """The pages reached from ``start_url`` by following ``next``, with their 1-based position.

    Columns: position, url, next_url, n_ships and results (the page's JSON
    array text). The walk fails when a reached page has no response, a final
    status other than 200, a body that is not an object with ``next`` and
    ``results``, or when a page is reached twice. Pages numbered and linked in
    order take a fast path; any other chain is ranked by pointer jumping,
    whose successor tables are stored so that each doubling step reads a small
    stored table rather than a plan that doubles in size.
    """
    nodes = materialize(page_nodes(latest_pages))
    bodies = nodes.select("url", "results")
    nodes = nodes.drop("results")
    n_pages, reached = _numbered_chain(nodes, start_url, page_prefix)
    small = F.broadcast if n_pages <= BROADCAST_ROWS else (lambda df: df)
    if reached is None:
        reached = _jumped_chain(spark, nodes, n_pages, start_url)

    walked = reached.join(small(nodes.withColumn("present", F.lit(True))), "url", "left")
    walked = fail_if(
        walked,
        [
            (F.col("present").isNull(), F.concat(F.lit("no response for catalogue page "), F.col("url"))),
            (F.col("offset") >= n_pages, F.concat(F.lit("catalogue page reached twice: "), F.col("url"))),
            (
                F.col("status").isNull() | (F.col("status") != 200),
                F.concat(F.lit("final status is not 200 for catalogue page "), F.col("url")),
            ),
            (~F.col("is_object"), F.concat(F.lit("catalogue page is not a JSON object: "), F.col("url"))),
            (~F.col("has_keys"), F.concat(F.lit("catalogue page lacks next or results: "), F.col("url"))),
            (F.col("n_ships").isNull(), F.concat(F.lit("catalogue page results is not an array: "), F.col("url"))),
        ],
        column="url",
    )
    # The page bodies stay where they are: the short rows of the walk are sent to them.
    return bodies.join(small(walked), "url").select(
        (F.col("offset") + 1).cast("int").alias("position"),
        "url",
        "next_url",
        "n_ships",
        "results",
    )


def ship_listings(walked: DataFrame) -> DataFrame:
    """One row per element of each reached page's ``results``: the ship's name, films and URL.

    A ship listed on two pages gives two rows. An element that is not an object,
    or lacks the key ``name`` or ``films``, fails the job, whatever the caller reads
    of the result; JSON null values are kept as NULL.
    """
    items = walked.select(
        F.col("position").alias("page_position"),
        F.posexplode(json_array_of_objects(F.col("results"))).alias("pos", "e"),
    )
    items = items.select(
        "page_position",
        (F.col("pos") + 1).cast("int").alias("item_position"),
        F.col("e")["name"].alias("name"),
        json_strings(F.col("e")["films"]).alias("films"),
        F.col("e")["url"].alias("ship_url"),
        F.coalesce(has_keys(F.col("e"), "name", "films"), F.lit(False)).alias("complete"),
    )
    items = fail_if(
        items,
        [(~F.col("complete"), F.concat(F.lit("a ship on catalogue page lacks name or films, position "), F.col("page_position").cast("string")))],
    )
    return items.drop("complete")


def sold_names(ships: DataFrame, posters: DataFrame, listings: int | None = None) -> DataFrame:
    """The distinct ship names that some poster names (NULL equals NULL).

    The catalogue's names are few next to the sales, so the sales' posters
    are semi-joined against the broadcast names before the distinct: the
    aggregate only ever holds catalogue names, however many sales and junk
    posters there are.
    """
    names = ships.select(F.col("name").alias("ship_name")).distinct()
    names = bounded_broadcast(names if listings is not None else materialize(names), known_rows=listings)
    hits = posters.select("poster_content").join(names, F.col("poster_content").eqNullSafe(F.col("ship_name")), "left_semi")
    return hits.distinct()


def sold_ships(ships: DataFrame, posters: DataFrame, listings: int | None = None) -> DataFrame:
    """Catalogue listings whose name equals a sold poster exactly (NULL equals NULL).

    ``posters`` has a column ``poster_content`` (the sales themselves or a
    distinct list). A listing is kept once however many sales name it. A
    kept ship whose films are JSON null fails the job. ``listings``, when
    given, bounds the number of listings and so of the names to broadcast.
    """
    sold = sold_names(ships, posters, listings)
    names = bounded_broadcast(sold if listings is not None else materialize(sold), known_rows=listings)
    kept = ships.join(names, ships["name"].eqNullSafe(names["poster_content"]), "left_semi")
    kept = fail_if(
        kept,
        [(F.col("films").isNull(), F.concat(F.lit("sold ship lists films null: "), F.coalesce(F.col("name"), F.lit("NULL"))))],
        column="page_position",
    )
    return kept.select("page_position", "item_position", "name", "films")


def ship_film_pairs(sold: DataFrame) -> DataFrame:
    """One row per film URL of each sold ship; repeated URLs and repeated listings repeat pairs."""
    return sold.select(F.col("name").alias("ship_names"), F.explode("films").alias("film_url"))


def film_urls(pairs: DataFrame) -> DataFrame:
    """Each film URL of a sold ship once, so each film document is needed once."""
    return pairs.select("film_url").distinct()


def film_lookup(urls: DataFrame, latest_docs: DataFrame) -> DataFrame:
    """Each needed film URL with its document's title and release date text.

    Fails when a URL has no response, a final status other than 200, or a body
    that is not a JSON object with ``title`` and ``release_date``. Documents
    no sold ship links to are never looked at.
    """
    docs = latest_docs.select(F.col("url").alias("film_url"), "status", "body", F.lit(True).alias("present"))
    joined = urls.join(docs, "film_url", "left").withColumn("obj", json_object(F.col("body")))
    joined = fail_if(
        joined,
        [
            (F.col("present").isNull(), F.concat(F.lit("no response for film document "), F.col("film_url"))),
            (
                F.col("status").isNull() | (F.col("status") != 200),
                F.concat(F.lit("final status is not 200 for film document "), F.col("film_url")),
            ),
            (F.col("obj").isNull(), F.concat(F.lit("film document is not a JSON object: "), F.col("film_url"))),
            (
                ~has_keys(F.col("obj"), "title", "release_date"),
                F.concat(F.lit("film document lacks title or release_date: "), F.col("film_url")),
            ),
        ],
        column="film_url",
    )
    return joined.select(
        "film_url",
        F.col("obj")["title"].alias("film_name"),
        F.col("obj")["release_date"].alias("release_date"),
    )


def ok_documents(latest_docs: DataFrame) -> DataFrame:
    """Final film responses with status 200 and a JSON object body, with title and release date text."""
    obj = json_object(F.col("body"))
    return (
        latest_docs.where(F.col("status") == 200)
        .select("url", obj.alias("obj"))
        .where(F.col("obj").isNotNull())
        .select("url", F.col("obj")["title"].alias("title"), F.col("obj")["release_date"].alias("release_date"))
    )
