"""Spines and interval expansion.

A spine is generated per key from that key's own first and last period with
``sequence`` + ``explode``; it is joined back on (key, period), so no global
calendar is cross-joined with the data and the expansion grows only with
the periods each key actually spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_sequence(start: Column, end_inclusive: Column) -> Column:
    """Months from ``start`` to ``end_inclusive`` (first-of-month dates)."""
    return F.sequence(start, end_inclusive, F.expr("INTERVAL 1 MONTH"))


def expand_months(df: DataFrame, start: Column, end_exclusive: Column, name: str) -> DataFrame:
    """One row per month m with start <= m < end_exclusive; empty when end <= start."""
    return (
        df.filter(end_exclusive > start)
        .withColumn(name, F.explode(month_sequence(start, F.add_months(end_exclusive, -1))))
    )


def zero_fill_months(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    zero_cols: dict[str, Column],
    months_after: int = 1,
) -> DataFrame:
    """Complete each key's months from its first to ``months_after`` past its last.

    ``zero_cols`` maps value columns to the value used on a filled month.
    Other non-key columns are null on filled months.
    """
    bounds = df.groupBy(*keys).agg(F.min(month_col).alias("__lo"), F.max(month_col).alias("__hi"))
    spine = bounds.select(
        *keys,
        F.explode(month_sequence(F.col("__lo"), F.add_months(F.col("__hi"), months_after))).alias(month_col),
    )
    filled = spine.join(df, list(keys) + [month_col], "left")
    for name, zero in zero_cols.items():
        filled = filled.withColumn(name, F.coalesce(F.col(name), zero))
    return filled


def fill_month_gaps(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    zero_cols: dict[str, Column],
    months_after: int = 1,
) -> DataFrame:
    """Like :func:`zero_fill_months`, without a join: each row also emits the
    empty months up to its key's next row (or ``months_after`` past the last).

    One window over the key's own months finds the next row; the generated
    rows stay in the same partitions, so a later window on the same key needs
    no further shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(month_col)
    others = [c for c in df.columns if c not in keys and c != month_col]
    end = F.coalesce(F.col("__next"), F.add_months(F.col(month_col), months_after + 1))
    spread = df.withColumn("__next", F.lead(month_col).over(w)).select(
        *keys,
        *others,
        F.col(month_col).alias("__own_month"),
        F.explode(month_sequence(F.col(month_col), F.add_months(end, -1))).alias(month_col),
    )
    own = F.col(month_col) == F.col("__own_month")
    return spread.select(
        *keys,
        month_col,
        *[
            F.when(own, F.col(c)).otherwise(zero_cols[c]).alias(c) if c in zero_cols else F.when(own, F.col(c)).alias(c)
            for c in others
        ],
    )
