"""Schema drift of landed reviews: which field paths and value kinds appear, and since when.

Each landed review is parsed as VARIANT and walked level by level as an array
of nodes: at every level an object node becomes its members, an array node its
elements, and a leaf passes through unchanged.  After eight levels, and then
after every four, the driver asks whether any node is left to open, so
arbitrarily deep new fields are found.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.functions.json_values import only_value
from reviewhouse.operators.nested import flat_columns


def _leaf_kind(type_name: Column) -> Column:
    return (
        F.when(type_name == "STRING", F.lit("string"))
        .when(type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
        .when(type_name.rlike(r"^DECIMAL\(\d+,\s*0\)$"), F.lit("integer"))
        .when(type_name.startswith("DECIMAL") | type_name.isin("FLOAT", "DOUBLE"), F.lit("number"))
        .when(type_name == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("null"))
    )


def _child_path(path: Column, step: Column) -> Column:
    return F.when(path == "", step).otherwise(F.concat(path, F.lit("__"), step))


def _expand(path: Column, kind: Column, node: Column) -> Column:
    """The next-level items of one item: members, elements, or the leaf itself."""
    t = F.schema_of_variant(node)
    members = F.transform(
        F.map_entries(F.try_variant_get(node, "$", "map<string,variant>")),
        lambda e: F.struct(
            _child_path(path, e["key"]).alias("path"), F.lit(None).cast("string").alias("kind"),
            e["value"].alias("node"),
        ),
    )
    elements = F.transform(
        F.try_variant_get(node, "$", "array<variant>"),
        lambda x: F.struct(
            F.concat(path, F.lit("[]")).alias("path"), F.lit(None).cast("string").alias("kind"),
            x.alias("node"),
        ),
    )
    done = F.array(F.struct(path.alias("path"), kind.alias("kind"), F.lit(None).cast("variant").alias("node")))
    leaf = F.array(F.struct(path.alias("path"), _leaf_kind(t).alias("kind"), F.lit(None).cast("variant").alias("node")))
    return (
        F.when(kind.isNotNull(), done)
        .when(t.startswith("OBJECT"), members)
        .when(t.startswith("ARRAY"), elements)
        .otherwise(leaf)
    )


def review_variants(pages: DataFrame) -> DataFrame:
    """fetch_id, fetched_at, position, review (VARIANT) for every usable landed review.

    A fetch is usable when it answered 200 with one JSON object that holds a
    ``reviews`` array; the body is parsed once, as VARIANT.
    """
    reviews = F.try_variant_get(only_value(F.col("body")), "$.reviews", "array<variant>")
    usable = F.when(F.col("http_status") == 200, reviews)
    return pages.select("fetch_id", "fetched_at", F.posexplode(usable).alias("position", "review"))


def schema_drift(pages: DataFrame) -> DataFrame:
    """path, kind, reviews (review elements containing it), first_seen (earliest fetch time).

    The walk runs on an array per review (``transform`` then ``flatten`` per
    level), so no row is multiplied until each review's distinct (path, kind)
    leaves are known; only those are exploded and aggregated.
    """
    el = review_variants(pages)
    root = F.struct(F.lit("").alias("path"), F.lit(None).cast("string").alias("kind"), F.col("review").alias("node"))
    items, levels = F.array(root), 8
    while True:
        for _ in range(levels):
            items = F.flatten(F.transform(items, lambda it: _expand(it["path"], it["kind"], it["node"])))
        # A merged schema would hide what lies below a type conflict, so the values themselves say if the walk is over.
        if not el.agg(F.max(F.exists(items, lambda it: it["kind"].isNull()))).first()[0]:
            break
        levels = 4
    leaves = F.array_distinct(F.transform(
        F.filter(items, lambda it: it["kind"].isNotNull() & (it["kind"] != "null")),
        lambda it: F.struct(it["path"].alias("path"), it["kind"].alias("kind")),
    ))
    per_review = el.select("fetched_at", F.explode(leaves).alias("leaf"))
    return per_review.groupBy(F.col("leaf.path").alias("path"), F.col("leaf.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("reviews"), F.min("fetched_at").alias("first_seen"))


def variant_schema_ddl(schema_text: str) -> str:
    """A Spark type from a merged VARIANT schema: objects become structs, JSON null
    becomes string and JSON decimals become double."""
    ddl = re.sub(r"\bOBJECT<", "STRUCT<", schema_text)
    ddl = re.sub(r"\bVOID\b", "STRING", ddl)
    return re.sub(r"\bDECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)


def infer_review_schema(pages: DataFrame) -> T.StructType:
    """The union of every landed review's fields and types, as a ``StructType``.

    Opt-in alternative to the fixed review schema: fields that appear in later
    loads show up as new columns instead of being ignored.
    """
    merged = review_variants(pages).agg(F.schema_of_variant_agg("review").alias("s")).first()["s"]
    if not merged or not merged.startswith("OBJECT"):
        return T.StructType([])
    return T.DataType.fromDDL(variant_schema_ddl(merged))


def flatten_inferred_reviews(pages: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """fetch_id, position and one column per non-array leaf of the inferred schema, named by path."""
    schema = schema if schema is not None else infer_review_schema(pages)
    typed = review_variants(pages).select(
        "fetch_id", "position", F.try_variant_get("review", "$", schema.simpleString()).alias("r"))
    return typed.select("fetch_id", "position", *flat_columns(schema, "r", skip_arrays=True))
