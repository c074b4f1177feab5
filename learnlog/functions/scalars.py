"""Scalar column expressions shared by the feature operators.

All of them are built-in Spark expressions, so they stay inside generated
code; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.operators.ordered import epoch_seconds

__all__ = ["epoch_seconds", "parse_ids", "category", "item_number", "cap", "log_scale",
           "ms_to_seconds", "rate_bucket", "time_bucket", "cut", "slow_flag", "c"]

# Item ids: 'A', six-digit test number, three-digit item number.
ITEM_ID_PATTERN = r"^A[0-9]{9}$"
# Test ids: 'A0', category digit 1-9, '0000', three-digit serial.
TEST_ID_PATTERN = r"^A0[1-9]0000[0-9]{3}$"


def c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def category(test_id: str | Column = "test_id") -> Column:
    """The category digit of a test id (its third character), as text."""
    return F.substring(c(test_id), 3, 1)


def item_number(item_id: str | Column = "item_id") -> Column:
    """The item's number within its test: the last three characters, as int."""
    return F.substring(c(item_id), -3, 3).try_cast("int")


def ids_agree(item_id: str | Column = "item_id", test_id: str | Column = "test_id") -> Column:
    """Characters 2-7 of the item id equal characters 2-4 and 8-10 of the test id."""
    return F.substring(c(item_id), 2, 6) == F.concat(F.substring(c(test_id), 2, 3),
                                                     F.substring(c(test_id), 8, 3))


def parse_ids(df: DataFrame, item: str = "item_id", test: str = "test_id") -> DataFrame:
    """Split item and test ids into their numeric parts.

    problem_number is 0-based; test_pre is the category block (characters
    2-4), test_post the serial (characters 8-10), category the digit, and
    test_total_id the six-digit test number written in the item id.
    """
    return df.select(
        "*",
        (F.substring(F.col(item), 8, 3).try_cast("int") - 1).alias("problem_number"),
        F.substring(F.col(test), 2, 3).try_cast("int").alias("test_pre"),
        F.substring(F.col(test), 8, 3).try_cast("int").alias("test_post"),
        F.substring(F.col(test), 3, 1).try_cast("int").alias("category"),
        F.substring(F.col(item), 2, 6).alias("test_total_id"),
    )


def cap(col: str | Column, limit: float = 300) -> Column:
    """Upper clip; NULL stays NULL (``least`` would turn NULL into the limit)."""
    x = c(col)
    return F.when(x > limit, F.lit(limit)).otherwise(x)


def log_scale(col: str | Column) -> Column:
    """ln(1 + x)."""
    return F.log1p(c(col))


def ms_to_seconds(col: str | Column, truncate: bool = False) -> Column:
    """Milliseconds to seconds: whole seconds for clocks, fractions for durations."""
    x = c(col)
    return F.floor(x / 1000).cast("long") if truncate else x / F.lit(1000.0)


def rate_bucket(col: str | Column) -> Column:
    """Smallest i in 1..19 with x < i * 0.05 (as doubles), else 20; NULL gives 20.

    The edges are the double products ``i * 0.05``, which differ from
    ``floor(x * 20) + 1`` at several tenths, so the ladder is explicit.
    """
    x = c(col).cast("double")
    expr = F.lit(20)
    for i in range(19, 0, -1):
        expr = F.when(x < F.lit(i * 0.05), F.lit(i)).otherwise(expr)
    return F.when(x.isNull(), F.lit(20)).otherwise(expr)


def time_bucket(col: str | Column) -> Column:
    """Smallest i in 1..29 with x < 10 * i, else 30; NULL gives 30."""
    x = c(col).cast("double")
    return (F.when(x.isNull(), F.lit(30))
             .when(x < 0, F.lit(1))
             .otherwise(F.least(F.floor(x / 10) + 1, F.lit(30)).cast("int")))


def cut(col: str | Column, edges: Sequence[float], labels: Sequence | None = None,
        right: bool = True) -> Column:
    """Bin on explicit edges; outside them is NULL.

    ``right=True`` closes bins on the right, ``(e[i], e[i+1]]``; otherwise on
    the left. Labels default to 0-based bin numbers.
    """
    x = c(col).cast("double")
    labels = list(labels) if labels is not None else list(range(len(edges) - 1))
    expr = F.lit(None)
    for i in range(len(edges) - 2, -1, -1):
        lo, hi = float(edges[i]), float(edges[i + 1])
        inside = (x > lo) & (x <= hi) if right else (x >= lo) & (x < hi)
        expr = F.when(inside, F.lit(labels[i])).otherwise(expr)
    return expr


def slow_flag(col: str | Column, limit: float = 300) -> Column:
    """1 when the solve time is at least ``limit``, else 0."""
    return F.when(c(col) >= limit, F.lit(1)).otherwise(F.lit(0))
