"""Which posters share their buyers, and what to suggest to a customer because of it.

Both reports rest on the number of buyers that two posters have in common. It is counted
over distinct baskets: customers with the same set of posters are taken together first, so
the pairs within a set are listed once, not once per customer, and each in one direction.

A few bulk buyers may have so many posters that the pairs within their sets outnumber all
others. Those pairs are not listed. Each poster remembers which bulk buyers have it, which
gives every pair its exact count. Of the posters that a poster shares with bulk buyers alone,
only the ones with the fewest buyers can be among its most similar, and only those are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import bounded_broadcast, materialize

# A bulk buyer's pairs are more than this part of all pairs, so there are fewer than 8 of them.
BULK_PART = 8

# Posters per block and pairs per task when the pairs within baskets are listed.
BLOCK = 500
TASK_PAIRS = 2_000_000

# The number of pairs within a basket.
_PAIRS = "size(basket) * (size(basket) - 1D) / 2"


def baskets_of(dw: DataFrame) -> tuple[DataFrame, list[int]]:
    """Each distinct set of posters that customers have, and the number of customers of each bulk basket.

    ``members`` are the customers with that ``basket`` and ``basket_id`` is one of them. In
    ``bulk`` the i-th bulk basket has bit i, the others have 0. Rows with a NULL poster or
    customer are left out.
    """
    bought = dw.select("poster_content", "cust_id").dropna()
    sets = bought.groupBy("cust_id").agg(F.sort_array(F.collect_set("poster_content")).alias("basket"))
    members = F.collect_list("cust_id").alias("members")
    baskets = materialize(sets.groupBy("basket").agg(F.min("cust_id").alias("basket_id"), members))
    total = baskets.agg(F.expr(f"sum({_PAIRS})")).first()[0] or 0
    bulk = baskets.where(F.expr(_PAIRS) * BULK_PART > total).select("basket_id", F.size("members")).collect()
    bit = F.lit(0)
    for i, (basket_id, _) in enumerate(bulk):
        bit = F.when(F.col("basket_id") == basket_id, 1 << i).otherwise(bit)
    return baskets.withColumn("bulk", bit), [n for _, n in bulk]


def _listed_pairs(baskets: DataFrame) -> DataFrame:
    """``n`` customers for each two posters ``p`` < ``q`` of a basket, large baskets dealt over many tasks."""
    several = baskets.where(F.size("basket") > 1).select("basket", F.size("members").alias("n"))
    tasks = 1 + int(several.agg(F.expr(f"sum({_PAIRS})")).first()[0] or 0) // TASK_PAIRS
    starts = F.sequence(F.lit(1), F.size("basket"), F.lit(BLOCK))
    rows = several.select("n", "basket", F.explode(starts).alias("i"))
    rows = rows.select("n", "basket", "i", F.explode(F.sequence("i", F.size("basket"), F.lit(BLOCK))).alias("j"))
    blocks = rows.select("n", F.slice("basket", F.col("i"), BLOCK).alias("ps"), F.slice("basket", F.col("j"), BLOCK).alias("qs"))
    firsts = blocks.repartition(tasks).select("n", "qs", F.explode("ps").alias("p"))
    return firsts.select("n", "p", F.explode("qs").alias("q")).where("p < q").groupBy("p", "q").agg(F.sum("n").alias("n"))


def similar_posters(baskets: DataFrame, bulk: list[int], depth: Column, k: int) -> DataFrame:
    """Pairs of posters ``p`` < ``q`` with a common buyer, among them the first ``depth`` of each poster's most similar.

    ``depth`` may use ``n_owned``, the posters of the largest basket with the poster, bulk
    buyers aside. Also given are the ``k`` posters most similar to any that a bulk buyer has,
    of those they lack. ``n_shared`` counts common buyers, ``n_p`` and ``n_q`` those of each,
    and ``bulk_p`` and ``bulk_q`` have the bits of their bulk baskets.
    """
    owned = baskets.select("bulk", F.size("members").alias("n"), F.size("basket").alias("size"), F.explode("basket").alias("name"))
    largest = F.coalesce(F.max(F.when(F.col("bulk") == 0, F.col("size"))), F.lit(0))
    posters = owned.groupBy("name").agg(F.sum("n").alias("n"), F.sum("bulk").alias("bulk"), largest.alias("n_owned"))
    posters = materialize(posters.withColumn("depth", depth.cast("int")))

    # Posters that the same bulk buyers have, those with the fewest buyers first.
    deepest = max(k, posters.agg(F.max("depth")).first()[0] or 0) + 1
    place = F.row_number().over(Window.partitionBy("bulk").orderBy("n", "name"))
    shelf = posters.where("bulk > 0").withColumn("place", place).where(F.col("place") <= deepest)
    shelf = shelf.groupBy(F.col("bulk").alias("shelf")).agg(F.sort_array(F.collect_list(F.struct("place", "name"))).alias("rare"))
    shelf = materialize(shelf.select("shelf", F.col("rare.name").alias("rare")))
    wanted = posters.where("bulk > 0").select("bulk", "name", F.col("depth") + 1)
    wanted = wanted.unionByName(shelf.select(F.col("shelf").alias("bulk"), F.col("rare")[0].alias("name"), F.lit(k).alias("(depth + 1)")))
    wanted = wanted.toDF("bulk", "name", "most").join(F.broadcast(shelf), F.col("bulk").bitwiseAND(F.col("shelf")) != 0)
    near = wanted.select("name", F.explode(F.slice("rare", F.lit(1), F.col("most"))).alias("other")).where("name != other")
    near = near.select(F.least("name", "other").alias("p"), F.greatest("name", "other").alias("q"), F.lit(0).cast("long").alias("n"))

    pairs = _listed_pairs(baskets.where("bulk = 0")).unionByName(near).groupBy("p", "q").agg(F.sum("n").alias("n"))
    for side in "pq":
        pairs = pairs.join(bounded_broadcast(posters.select("name", "n", "bulk").toDF(side, f"n_{side}", f"bulk_{side}")), side)
    n_shared, both = F.col("n"), F.col("bulk_p").bitwiseAND(F.col("bulk_q"))
    for i, members in enumerate(bulk):
        n_shared += F.when(both.bitwiseAND(1 << i) != 0, members).otherwise(0)
    return pairs.withColumn("n_shared", n_shared).drop("n")


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair as two rows, with its ``similarity``: common buyers over buyers of either."""
    sides = [
        F.struct(*(F.col(c).alias(name) for c, name in zip(columns, ("poster_content", "related_poster", "n_related", "bulk", "bulk_related"))))
        for columns in (("p", "q", "n_q", "bulk_p", "bulk_q"), ("q", "p", "n_p", "bulk_q", "bulk_p"))
    ]
    similarity = F.col("n_shared") / (F.col("n_p") + F.col("n_q") - F.col("n_shared"))
    return pairs.select("n_shared", similarity.alias("similarity"), F.inline(F.array(*sides)))


def related_posters(dw: DataFrame, k: int = 10) -> DataFrame:
    """Per poster the ``k`` others whose buyers overlap most with its own.

    Ties go to more common buyers, then to the first name.
    """
    best = Window.partitionBy("poster_content").orderBy(F.desc("similarity"), F.desc("n_shared"), "related_poster")
    similar = _both_ways(similar_posters(*baskets_of(dw), F.lit(k), k))
    ranked = similar.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("poster_content", "rank", "related_poster", "n_shared", "similarity")


def customer_recommendations(dw: DataFrame, k: int = 10) -> DataFrame:
    """Per customer the ``k`` posters they lack that are most similar to one they have.

    ``score`` is that similarity and ``because_of`` the poster they have, the first by name
    among equals. Equal scores go to the poster with more buyers, then to the first name.

    Customers with the same posters get the same suggestions, found once. The lists of
    similar posters are sorted like the suggestions. Whatever stands before a suggestion in
    its list is owned or suggested as well, so of a customer with n posters only the first
    n + k - 1 entries of each list are looked at, without losing any. For bulk buyers all
    pairs of a poster they have and one they lack are compared instead.
    """
    baskets, bulk_sizes = baskets_of(dw)
    similar = _both_ways(materialize(similar_posters(baskets, bulk_sizes, F.col("n_owned") + (k - 1), k)))
    order = [F.desc("similarity"), F.desc("n_related"), "related_poster"]
    place = F.row_number().over(Window.partitionBy("poster_content").orderBy(*order))
    owned = baskets.select("basket_id", "bulk", F.size("basket").alias("n_owned"), F.explode("basket").alias("poster_content"))
    deepest = owned.where("bulk = 0").groupBy("poster_content").agg((F.max("n_owned") + (k - 1)).alias("depth"))
    entry = F.struct("place", (-F.col("similarity")).alias("distance"), (-F.col("n_related")).alias("rarity"), F.col("related_poster").alias("name"))
    lists = similar.withColumn("place", place).join(deepest, "poster_content").where("place <= depth")
    lists = lists.groupBy("poster_content").agg(F.sort_array(F.collect_list(entry)).alias("related"))

    listed = owned.where("bulk = 0").join(lists, "poster_content")
    offered = listed.select("basket_id", "poster_content", F.inline(F.slice("related", F.lit(1), F.col("n_owned") + (k - 1))))
    offered = offered.select("basket_id", "name", F.struct("distance", F.col("poster_content").alias("because_of")).alias("nearest"), "rarity")
    bulk = baskets.where("bulk > 0").select("basket_id", F.col("bulk").alias("bit"))
    lacking = (F.col("bulk").bitwiseAND(F.col("bit")) != 0) & (F.col("bulk_related").bitwiseAND(F.col("bit")) == 0)
    nearest = F.struct((-F.col("similarity")).alias("distance"), F.col("poster_content").alias("because_of")).alias("nearest")
    bulk = similar.join(F.broadcast(bulk), lacking)
    offered = offered.unionByName(bulk.select("basket_id", F.col("related_poster").alias("name"), nearest, (-F.col("n_related")).alias("rarity")))

    # Posters they have go through the same aggregate, which saves an anti join.
    had = owned.select("basket_id", F.col("poster_content").alias("name"), F.lit(True).alias("owned"))
    best = (
        offered.unionByName(had, allowMissingColumns=True)
        .groupBy("basket_id", "name")
        .agg(F.min("nearest").alias("nearest"), F.min("rarity").alias("rarity"), F.max("owned").alias("owned"))
        .where("owned is null")
    )
    first = Window.partitionBy("basket_id").orderBy("nearest.distance", "rarity", "name")
    ranked = best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    found = ranked.join(baskets.select("basket_id", "members"), "basket_id").withColumn("cust_id", F.explode("members"))
    return found.select("cust_id", "rank", F.col("name").alias("poster_content"), (-F.col("nearest.distance")).alias("score"), "nearest.because_of")
