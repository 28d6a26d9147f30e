"""Numeric helpers shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Two-place rounding: ``x * 100`` (double arithmetic) rounded half away from zero, over 100.

    Spark's ``round(x, 2)`` rounds the decimal expansion of ``x`` and disagrees
    with this on values such as 41/40; scaling first gives the stated result.
    Adding 0.0 turns a negative zero into zero.
    """
    return F.round(x.cast("double") * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def majority_label(negatives: Column, positives: Column) -> Column:
    """negative when negatives outnumber positives, positive when fewer, else neutral."""
    return (
        F.when(negatives > positives, F.lit("negative"))
        .when(negatives < positives, F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )
