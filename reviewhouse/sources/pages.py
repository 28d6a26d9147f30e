"""Landed review-feed pages: validation, unwrapping and flattening.

Each ``review_pages`` row is one HTTP fetch of one page of a shop's feed.  A
fetch is usable ("ok") when it answered 200 with a body that is one JSON object
holding a ``reviews`` array.  Bodies are parsed once with the fixed page schema
(:data:`reviewhouse.schemas.PAGE_JSON`); only bodies that the fixed schema
flags as corrupt are re-parsed as VARIANT to tell malformed JSON from a
well-formed object without reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewhouse.functions.json_values import only_value
from reviewhouse.functions.times import parse_iso_timestamp, utc_date
from reviewhouse.operators.nested import leaf_paths
from reviewhouse.schemas import CORRUPT_COLUMN, LINE_JSON, PAGE_JSON, REVIEW_JSON

OK = "ok"
HTTP_ERROR = "http_error"
NO_BODY = "no_body"
BAD_JSON = "bad_json"
NO_REVIEWS = "no_reviews"

FETCH_COLUMNS = ("fetch_id", "load_id", "merchant_identifier", "page", "fetched_at", "http_status")


def _verdict(http_status: Column, body: Column, env: Column) -> Column:
    # Only rows the fixed schema could not read cleanly pay for a VARIANT parse.
    variant = only_value(body)
    # The fixed schema ignores what follows the first object; counting the values of the whole text doesn't.
    is_one_value = F.endswith(F.rtrim(F.translate(body, "\t\r\n", "   ")), F.lit("}")) & (
        F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))), F.lit(0)) == 1)
    reviews_array = F.try_variant_get(variant, "$.reviews", "array<variant>")
    is_object = F.startswith(F.schema_of_variant(variant), F.lit("OBJECT"))
    return (
        F.when(http_status.isNull() | (http_status != 200), F.lit(HTTP_ERROR))
        .when(body.isNull(), F.lit(NO_BODY))
        .when(env.isNull() | ~is_one_value, F.lit(BAD_JSON))
        .when(env["reviews"].isNotNull(), F.lit(OK))
        .when(env[CORRUPT_COLUMN].isNull(), F.lit(NO_REVIEWS))
        .when(variant.isNull(), F.lit(BAD_JSON))
        .when(reviews_array.isNotNull(), F.lit(OK))
        .when(is_object, F.lit(NO_REVIEWS))
        .otherwise(F.lit(BAD_JSON))
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Every fetch with its parsed envelope ``env`` and its ``verdict``."""
    env = F.from_json(F.col("body"), PAGE_JSON, {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    parsed = pages.select(*FETCH_COLUMNS, "body", env.alias("env"))
    return parsed.withColumn("verdict", _verdict(F.col("http_status"), F.col("body"), F.col("env")))


def validate_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """fetch_id, verdict, review_count (length of reviews for ok fetches).

    ``keep`` names fetch columns to carry along; ``body`` is kept for rejected
    fetches only.
    """
    parsed = parse_pages(pages)
    count = F.when(
        F.col("verdict") == OK,
        F.coalesce(
            F.size(F.col("env.reviews")),
            F.array_size(F.try_variant_get(F.try_parse_json("body"), "$.reviews", "array<variant>")),
        ),
    )
    carried = [F.when(F.col("verdict") != OK, F.col("body")).alias("body") if c == "body" else F.col(c)
               for c in keep]
    return parsed.select("fetch_id", "verdict", count.cast("int").alias("review_count"), *carried)


def good_pages(pages: DataFrame) -> DataFrame:
    """Usable fetches only, with their parsed envelope.

    For row-level work prefer :func:`review_elements`: a filter on the verdict
    is pushed below the parse by the optimizer and parses each body twice.
    """
    return parse_pages(pages).where(F.col("verdict") == OK).drop("body", "verdict")


def _reviews_one_by_one(body: Column) -> Column:
    """The reviews of a page that the fixed schema can't read as a whole.

    One element that is no object would void all others of its array, so each
    review and each product is parsed by itself; a bad one has only NULLs.
    """
    def read(review: Column) -> Column:
        lines = F.transform(F.try_variant_get(review, "$.products", "array<variant>"),
                            lambda line: F.from_json(F.to_json(line), LINE_JSON))
        return F.from_json(F.to_json(review), REVIEW_JSON).withField("products", lines)

    return F.transform(F.try_variant_get(F.try_parse_json(body), "$.reviews", "array<variant>"), read)


def reviews_of_parsed() -> Column:
    """The reviews of each :func:`parse_pages` row, as many as its array has; NULL for an unusable fetch."""
    usable = F.col("verdict") == OK
    return (F.when(usable & F.col(f"env.{CORRUPT_COLUMN}").isNull(), F.col("env.reviews"))
            .when(usable, _reviews_one_by_one(F.col("body"))))


def review_elements(pages: DataFrame) -> DataFrame:
    """One row per element of ``reviews`` in every usable fetch, every copy kept.

    Columns: the fetch columns, ``meta_pages``, ``position`` (0-based) and ``r``
    (the review struct).  Unusable fetches explode to nothing instead of being
    filtered, so each body is parsed exactly once, after any spreading shuffle.
    """
    return parse_pages(pages).select(
        *FETCH_COLUMNS,
        F.col("env.summary.meta.pages").alias("meta_pages"),
        F.posexplode(reviews_of_parsed()).alias("position", "r"),
    )


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """fetch_id, load_id, page, position, url, product_count, meta_pages."""
    el = review_elements(pages)
    products = F.col("r.products")
    return el.select(
        "fetch_id", "load_id", "page", "position",
        F.col("r.url").alias("url"),
        F.when(products.isNotNull(), F.size(products)).cast("int").alias("product_count"),
        "meta_pages",
    )


# Flat review and line columns: every non-array leaf of the fixed review and
# line schemas, named by its path joined with "__".
REVIEW_FIELDS = {"__".join(p): ".".join(p) for p, t in leaf_paths(REVIEW_JSON) if not isinstance(t, ArrayType)}
REVIEW_TIME_FIELDS = ("last_updated_date", "service__created_at")

LINE_FIELDS = {"__".join(p): ".".join(p) for p, t in leaf_paths(LINE_JSON) if not isinstance(t, ArrayType)}
LINE_TIME_FIELDS = ("created_at",)


def _flat(struct: str, fields: dict[str, str], times: tuple[str, ...]) -> list[Column]:
    cols = []
    for name, path in fields.items():
        c = F.col(f"{struct}.{path}")
        cols.append((parse_iso_timestamp(c) if name in times else c).alias(name))
    return cols


def flatten_elements(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat review rows from :func:`review_elements` output (``products`` dropped)."""
    return elements.select("fetch_id", "position", *keep, *_flat("r", REVIEW_FIELDS, REVIEW_TIME_FIELDS))


def flatten_reviews(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """fetch_id, position and every review field with ``__`` for each nesting step.

    ``keep`` names fetch columns (such as ``load_id`` or ``fetched_at``) to carry along.
    """
    return flatten_elements(review_elements(pages), keep)


def lines_of_elements(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per element of each review's ``products`` array."""
    exploded = elements.select(
        "fetch_id", "position", *keep,
        F.posexplode(F.col("r.products")).alias("_list_idx", "p"),
    )
    return exploded.select(
        "fetch_id", "position", *keep,
        F.col("_list_idx").cast("bigint").alias("_list_idx"),
        *_flat("p", LINE_FIELDS, LINE_TIME_FIELDS),
    )


def review_lines(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """fetch_id, position, _list_idx and each line field with ``__`` for nesting."""
    return lines_of_elements(review_elements(pages), keep)


def paged_scan(pages: DataFrame, load_id: str, max_pages: int) -> DataFrame:
    """One run's feed read from page 1 up to ``min(max_pages, feed page total)``.

    For each page the latest usable fetch (by ``fetched_at``) is read.  The
    page total is the largest ``summary.meta.pages`` among the run's usable
    fetches; without one the cap alone bounds the scan.
    """
    if max_pages is None or int(max_pages) < 1:
        raise ValueError(f"max_pages must be an integer of at least 1, got {max_pages!r}")
    run = pages.where(F.col("load_id") == F.lit(load_id))
    good = good_pages(run).select(
        "fetch_id", "load_id", "page", "fetched_at", F.col("env.summary.meta.pages").alias("meta_pages"))
    total = good.groupBy("load_id").agg(F.max("meta_pages").alias("total"))
    latest = (
        good.where(F.col("page").between(1, int(max_pages)))
        .groupBy("load_id", "page")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("pick"))
    )
    chosen = (
        latest.join(total, "load_id")
        .where(F.col("total").isNull() | (F.col("page") <= F.col("total")))
        .select(F.col("pick.fetch_id").alias("fetch_id"))
    )
    return review_elements(run).join(chosen, "fetch_id", "left_semi").select(
        "page", "position", F.col("r.url").alias("url"),
        F.col("r.merchant.identifier").alias("merchant_identifier"),
    )


def filtered_scan(pages: DataFrame, since=None, until=None) -> DataFrame:
    """Landed reviews whose service creation date (UTC) lies in [since, until]."""
    flat = flatten_reviews(pages)
    day = utc_date(F.col("service__created_at"))
    cond = day.isNotNull()
    if since is not None:
        cond = cond & (day >= F.lit(since).cast("date"))
    if until is not None:
        cond = cond & (day <= F.lit(until).cast("date"))
    return flat.where(cond).select(
        "fetch_id", "position", "url", F.col("service__created_at").alias("created_at")
    )


# Reference SQL (DuckDB) over ``review_pages``.  A usable fetch answered 200
# with a body that is a JSON object holding a ``reviews`` array.
ISO_TIMESTAMP_SQL = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?"

GOOD_ELEMENTS_CTE = """
fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM review_pages
),
good AS (
    SELECT * FROM fetches
    WHERE http_status = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.reviews') = 'ARRAY'
),
elements AS (
    SELECT fetch_id, load_id, merchant_identifier, page, fetched_at,
           TRY_CAST(json_extract(j, '$.summary.meta.pages') AS BIGINT) AS meta_pages,
           unnest(l) AS e, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position
    FROM (SELECT *, CAST(json_extract(j, '$.reviews') AS JSON[]) AS l FROM good)
)"""


def _ts_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '{ISO_TIMESTAMP_SQL}') "
            f"THEN TRY_CAST(trim({expr}) AS TIMESTAMPTZ) END")


VALIDATE_PAGES_SQL = """
SELECT fetch_id, verdict,
       CASE WHEN verdict = 'ok' THEN CAST(json_array_length(CAST(body AS JSON), '$.reviews') AS INTEGER) END
           AS review_count
FROM (
    SELECT fetch_id, body,
        CASE
            WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_type(CAST(body AS JSON), '$.reviews'), '') <> 'ARRAY' THEN 'no_reviews'
            ELSE 'ok'
        END AS verdict
    FROM review_pages
)
"""

UNWRAP_PAGES_SQL = f"""
WITH {GOOD_ELEMENTS_CTE}
SELECT fetch_id, load_id, page, position, e->>'$.url' AS url,
       CASE WHEN json_type(e, '$.products') = 'ARRAY'
            THEN CAST(json_array_length(e, '$.products') AS INTEGER) END AS product_count,
       meta_pages
FROM elements
"""

FLATTEN_REVIEWS_SQL = f"""
WITH {GOOD_ELEMENTS_CTE}
SELECT fetch_id, position,
       e->>'$.url' AS url,
       e->>'$.id' AS id,
       e->>'$.merchant.identifier' AS merchant__identifier,
       e->>'$.customer.display_name' AS customer__display_name,
       e->>'$.customer.location' AS customer__location,
       e->>'$.locale' AS locale,
       {_ts_sql("e->>'$.last_updated_date'")} AS last_updated_date,
       e->>'$.service.id' AS service__id,
       {_ts_sql("e->>'$.service.created_at'")} AS service__created_at,
       TRY_CAST(e->>'$.service.rating.rating' AS BIGINT) AS service__rating__rating,
       TRY_CAST(e->>'$.service.rating.min' AS BIGINT) AS service__rating__min,
       TRY_CAST(e->>'$.service.rating.max' AS BIGINT) AS service__rating__max,
       e->>'$.service.moderation_status' AS service__moderation_status,
       e->>'$.service.feedback_verification_state' AS service__feedback_verification_state,
       TRY_CAST(e->>'$.service.helpful_votes' AS BIGINT) AS service__helpful_votes,
       e->>'$.service.title' AS service__title
FROM elements
"""

LINE_ELEMENTS_CTE = f"""{GOOD_ELEMENTS_CTE},
line_elements AS (
    SELECT fetch_id, load_id, position, unnest(pl) AS p,
           CAST(generate_subscripts(pl, 1) - 1 AS BIGINT) AS _list_idx
    FROM (
        SELECT *, CAST(json_extract(e, '$.products') AS JSON[]) AS pl
        FROM elements WHERE json_type(e, '$.products') = 'ARRAY'
    )
)"""

REVIEW_LINES_SQL = f"""
WITH {LINE_ELEMENTS_CTE}
SELECT fetch_id, position, _list_idx,
       p->>'$.product.sku' AS product__sku,
       p->>'$.product.title' AS product__title,
       TRY_CAST(p->>'$.rating.rating' AS BIGINT) AS rating__rating,
       p->>'$.review' AS review,
       {_ts_sql("p->>'$.created_at'")} AS created_at,
       p->>'$.attributes.colour' AS attributes__colour,
       p->>'$.attributes.size' AS attributes__size
FROM line_elements
"""

FILTERED_SCAN_SQL = f"""
WITH {GOOD_ELEMENTS_CTE}
SELECT fetch_id, position, url, created_at FROM (
    SELECT fetch_id, position, e->>'$.url' AS url,
           {_ts_sql("e->>'$.service.created_at'")} AS created_at
    FROM elements
) WHERE created_at IS NOT NULL
"""

# The paged scan of the latest run that landed pages, at that run's own cap.
PAGED_SCAN_SQL = f"""
WITH {GOOD_ELEMENTS_CTE},
run AS (
    SELECT load_id, max_pages FROM load_runs
    WHERE load_id IN (SELECT load_id FROM review_pages)
    ORDER BY started_at DESC, load_id DESC LIMIT 1
),
run_good AS (SELECT * FROM good WHERE load_id = (SELECT load_id FROM run)),
total AS (SELECT max(TRY_CAST(json_extract(j, '$.summary.meta.pages') AS BIGINT)) AS pages FROM run_good),
picked AS (
    SELECT fetch_id FROM (
        SELECT fetch_id, page,
               row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM run_good
        WHERE page >= 1 AND page <= (SELECT max_pages FROM run)
          AND ((SELECT pages FROM total) IS NULL OR page <= (SELECT pages FROM total))
    ) WHERE rn = 1
)
SELECT page, position, e->>'$.url' AS url, e->>'$.merchant.identifier' AS merchant_identifier
FROM elements WHERE fetch_id IN (SELECT fetch_id FROM picked)
"""
