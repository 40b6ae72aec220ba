"""URL verdicts: fixed rules first, then a tree of path templates learned from labelled URLs.

Per host, the tree replaces path segments that vary, such as numbers and titles, by a
wildcard, and merges branches whose share of blocked URLs does not differ from that of
their siblings. Branches without labels have no such share, so they merge only with each
other. A template is rejected when nearly all of its labelled URLs are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import store

# Segments of a path that the tree tells apart, or more if a rule has more; what follows belongs to the last of them.
DEPTH = 3
# A segment without labels varies if a path has more than SIBLINGS values there, this one in fewer than SUPPORT URLs.
SIBLINGS = 20
SUPPORT = 20
# Standard errors within which a branch is like its siblings.
ALIKE = 2.0
# Smoothed share of blocked URLs from which a template is rejected.
PURITY = 0.9

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``; null if none does."""
    fitting = []
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fitting.append(F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<name:string,verdict:string>"))


def learn_templates(paths: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The ``template`` of each row of ``paths(host, path, n, blocked, allowed)``, and whether it is ``rejected``.

    ``n`` counts the URLs of a path, ``blocked`` and ``allowed`` those with a label.
    Templates without labelled URLs are not rejected. In a template, ``*`` stands for
    segments with labels and ``?`` for those without. ``depth`` is the number of segments
    told apart; where labels differ only further down, URLs share a template.
    """
    # A segment that is a star itself is written in its encoded form, as it is no wildcard.
    parts = F.filter(F.split(F.replace("path", F.lit("*"), F.lit("%2A")), "/"), lambda x: x != "")
    tree = paths.select("*", parts.alias("parts"), F.lit("").alias("template"))
    sums = [F.sum(c).alias(c) for c in ("n", "blocked", "allowed")]
    for level in range(depth):
        part = F.coalesce(F.get("parts", F.lit(level)), F.lit(""))
        tree = tree.withColumn("part", part)
        branches = store(tree.groupBy("host", "template", "part").agg(*sums), "branches")
        total = branches.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.sum("allowed").alias("a"), F.count("*").alias("siblings"))
        labelled, all_labelled = F.col("blocked") + F.col("allowed"), F.col("b") + F.col("a")
        mean = F.col("b") / F.greatest(all_labelled, F.lit(1))
        error = F.sqrt(mean * (1 - mean) / F.greatest(labelled, F.lit(1)))
        alike = (labelled > 0) & (F.abs(F.col("blocked") / F.greatest(labelled, F.lit(1)) - mean) <= ALIKE * error)
        rare = (labelled == 0) & (F.col("n") < SUPPORT) & (F.col("siblings") > SIBLINGS)
        name = F.when(F.col("part") == "", "").when(alike, "*").when(rare, "?").otherwise(F.col("part"))
        names = branches.join(total, ["host", "template"]).select("host", "template", "part", name.alias("name"))
        tree = tree.join(names, ["host", "template", "part"]).withColumn("template", F.concat("template", F.lit("/"), "name")).drop("part", "name")
    tree = store(tree.drop("parts"), "templates")
    purity = (F.sum("blocked") + 1) / (F.sum("blocked") + F.sum("allowed") + 2)
    judged = tree.groupBy("host", "template").agg((purity >= PURITY).alias("rejected"))
    return tree.join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, id_column: str, url_column: str, rules: list[Rule]) -> DataFrame:
    """A verdict, ``allow`` or ``block``, for every URL.

    The longest fitting rule decides. URLs under rules are the labels from which the
    path templates are learned that judge the others. Null URLs and those without
    ``://`` have an empty host and path and are allowed. Rows are judged one by one,
    repeated ones too; other columns are not read; an empty table gives an empty result.

    Returns ``id``, ``host``, ``path``, ``rule`` (null if none fits), ``template`` and ``verdict``.
    """
    urls = pages.select(F.col(id_column).alias("id"), url_host(url_column).alias("host"), url_path(url_column).alias("path"))
    urls = store(urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)), "urls")
    paths = urls.groupBy("host", "path").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("rule.verdict") == "block").alias("blocked"),
        F.count_if(F.col("rule.verdict") == "allow").alias("allowed"),
    )
    depth = max([DEPTH, *(len([x for x in rule.path.split("/") if x]) for rule in rules)])
    learned = learn_templates(paths, depth).select("host", "path", "template", F.when(F.col("rejected"), "block").otherwise("allow").alias("learned"))
    return urls.join(learned, ["host", "path"]).select(
        "id", "host", "path", F.col("rule.name").alias("rule"), "template", F.coalesce("rule.verdict", "learned").alias("verdict")
    )
