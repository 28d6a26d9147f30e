"""Nested-data normalisation for any schema.

* :func:`leaf_paths` walks a ``StructType`` and names every non-struct leaf
  by its path.
* :func:`flatten` turns each struct leaf of a DataFrame into one column named
  by its path joined with ``__``.  Arrays stay as columns.
* :func:`child_table` turns an array of structs into a child table with one
  flat row per element, its 0-based position and the parent's key columns.
  An empty or NULL array gives no rows.

All of these are one ``select`` or ``posexplode`` over column paths, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEP = "__"


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """(path, type) of every non-struct field, depth first in schema order."""
    out = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path))
        else:
            out.append((path, field.dataType))
    return out


def _ref(root: str | None, path: tuple[str, ...]) -> Column:
    parts = ([root] if root else []) + list(path)
    c = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        c = c[p]
    return c


def flat_columns(schema: T.StructType, root: str | None = None, sep: str = SEP,
                 skip_arrays: bool = False) -> list[Column]:
    """Columns for every leaf of ``schema`` (under struct column ``root``), named by path."""
    cols = []
    for path, dtype in leaf_paths(schema):
        if skip_arrays and isinstance(dtype, T.ArrayType):
            continue
        cols.append(_ref(root, path).alias(sep.join(path)))
    return cols


def flatten(df: DataFrame, sep: str = SEP) -> DataFrame:
    """Every struct leaf of ``df`` as its own column named by its path joined with ``sep``."""
    return df.select(*flat_columns(df.schema, None, sep))


def child_table(df: DataFrame, array_column: str, keys: list[str], index: str = "_list_idx",
                sep: str = SEP) -> DataFrame:
    """One flat row per element of ``array_column`` (an array of structs) with ``keys`` and ``index``."""
    element = df.schema[array_column].dataType.elementType
    exploded = df.select(*keys, F.posexplode(F.col(array_column)).alias(index, "_el"))
    return exploded.select(*keys, F.col(index).cast("bigint").alias(index), *flat_columns(element, "_el", sep))
