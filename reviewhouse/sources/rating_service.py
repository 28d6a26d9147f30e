"""Per-SKU catalog-rating lookups, fetched on executors.

SKUs are reduced to distinct values first (one lookup per SKU per run) and
spread over ``partitions`` tasks, which bounds the number of concurrent
requests.  Each lookup becomes one row in the landed lookup form (lookup_id,
load_id, merchant_identifier, requested_sku, period_days, fetched_at,
http_status, error, body); a failed or empty answer is recorded, not raised,
so one SKU never stops the run and failures can be retried later.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.sources.http import HttpTransport

LOOKUP_SCHEMA = ("lookup_id bigint, load_id string, merchant_identifier string, requested_sku string, "
                 "period_days int, fetched_at timestamp, http_status int, error string, body string")

RATINGS_PATH = "products/ratings"


def lookup_id_of(load_id: str, sku: str) -> int:
    return int(hashlib.sha1(f"{load_id}|{sku}".encode()).hexdigest()[:15], 16)


def rating_params(merchant_id: str, sku: str, period_days: int | None) -> dict[str, str]:
    """Request parameters; a trailing window is sent as ``<n>days`` and omitted for None or 0."""
    params = {"merchant_identifier": merchant_id, "product_sku": sku}
    if period_days:
        params["since_period"] = f"{int(period_days)}days"
    return params


def fetch_ratings(skus: DataFrame, base_url: str, merchant_id: str, load_id: str,
                  period_days: int | None = None, transport=None, partitions: int | None = None) -> DataFrame:
    """One lookup row per distinct non-empty ``sku`` of ``skus``."""
    chosen = transport if transport is not None else HttpTransport()
    url = f"{base_url.rstrip('/')}/{RATINGS_PATH}"
    distinct = skus.select("sku").where(F.col("sku").isNotNull() & (F.col("sku") != "")).distinct()
    if partitions:
        distinct = distinct.repartition(int(partitions), "sku")

    def lookups(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            rows = []
            for sku in batch["sku"]:
                status, body, error = chosen.get(url, rating_params(merchant_id, sku, period_days))
                rows.append({
                    "lookup_id": lookup_id_of(load_id, sku), "load_id": load_id,
                    "merchant_identifier": merchant_id, "requested_sku": sku,
                    "period_days": int(period_days) if period_days is not None else None,
                    "fetched_at": pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)),
                    "http_status": status, "error": error, "body": body,
                })
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in LOOKUP_SCHEMA.split(", ")])
            frame["period_days"] = frame["period_days"].astype("Int32")
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    return distinct.mapInPandas(lookups, LOOKUP_SCHEMA)
