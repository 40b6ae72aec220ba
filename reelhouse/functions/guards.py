"""Row-level guards that stop a job while it runs.

A check folded into the plan fires inside the same tasks that compute the
result, so validation costs no extra pass over the data. As a filter it also
fires for readers that select other columns or only count rows. Spark may move a
filter below a join, though, where it sees rows that the join drops; a rule about
joined rows only is attached to a column instead, which the caller must keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[Column, Column | str]]) -> Column:
    """The message of the first rule whose condition holds, else NULL."""
    expr = None
    for cond, message in rules:
        msg = F.lit(message) if isinstance(message, str) else message
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr


def fail_if(df: DataFrame, rules: Sequence[tuple[Column, Column | str]], column: str | None = None) -> DataFrame:
    """Return ``df`` unchanged, but raise when a row meets one of the rules.

    The guard is a filter, or part of ``column`` when one is given; that column
    must then stay in the caller's result for the guard to run.
    """
    if not rules:
        return df
    problem = first_failure(rules)
    if column is None:
        return df.where(F.when(problem.isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(F.lit(True)))
    guarded = F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(F.col(column))
    return df.withColumn(column, guarded.cast(df.schema[column].dataType))
