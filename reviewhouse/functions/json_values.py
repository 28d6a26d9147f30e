"""Reading whole JSON texts as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def only_value(body: Column) -> Column:
    """The JSON value that is all of ``body``; NULL if other text follows it."""
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))
