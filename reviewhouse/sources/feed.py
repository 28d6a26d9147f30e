"""The review feed as a Spark Python Data Source (format ``review_feed``).

The driver fetches pages until one tells the feed's page total
(``summary.meta.pages``), usually page 1, and plans pages 1 to ``min(max_pages, total)``;
executors fetch the remaining pages, ``pages_per_partition`` at a time, so
the partition count bounds the concurrency against the service.  Every fetch
becomes one row in the landed-page form (fetch_id, load_id,
merchant_identifier, page, fetched_at, http_status, body), failures included,
so validation and flattening downstream are the same as for landed data.

Options: ``base_url`` and ``merchant_id`` (required), ``max_pages`` (default
1, at least 1), ``since`` and ``until`` (sent unchanged when given),
``load_id`` (default: the current epoch seconds), ``pages_per_partition``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import time

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reviewhouse.sources.http import HttpTransport

PAGE_SCHEMA = ("fetch_id bigint, load_id string, merchant_identifier string, page bigint, "
               "fetched_at timestamp, http_status int, body string")

REVIEWS_PATH = "reviews/all"


def fetch_id_of(load_id: str, page: int) -> int:
    """A stable 60-bit id for one page fetch of one load."""
    return int(hashlib.sha1(f"{load_id}|{page}".encode()).hexdigest()[:15], 16)


def page_total(body: str | None) -> int | None:
    try:
        total = json.loads(body)["summary"]["meta"]["pages"]
        return int(total) if total is not None else None
    except (TypeError, ValueError, KeyError):
        return None


class PageRange(InputPartition):
    def __init__(self, first: int, last: int, answers: dict[int, tuple]):
        super().__init__((first, last))
        self.first = first
        self.last = last
        self.answers = answers


class ReviewFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport):
        self.transport = transport
        self.base_url = options["base_url"].rstrip("/")
        self.merchant_id = options["merchant_id"]
        self.max_pages = int(options.get("max_pages", "1"))
        if self.max_pages < 1:
            raise ValueError(f"max_pages must be at least 1, got {self.max_pages}")
        self.since = options.get("since") or None
        self.until = options.get("until") or None
        self.load_id = options.get("load_id") or f"{time.time():.6f}"
        self.per_partition = max(1, int(options.get("pages_per_partition", "1")))

    def _params(self, page: int) -> dict[str, str]:
        params = {"merchant_identifier": self.merchant_id, "page": str(page)}
        if self.since:
            params["since"] = self.since
        if self.until:
            params["until"] = self.until
        return params

    def _fetch(self, page: int) -> tuple:
        status, body, _ = self.transport.get(f"{self.base_url}/{REVIEWS_PATH}", self._params(page))
        return status, body, _dt.datetime.now(_dt.timezone.utc)

    def partitions(self):
        answers, total = {}, None
        while total is None and len(answers) < self.max_pages:  # any page may lack the total
            page = len(answers) + 1
            answers[page] = self._fetch(page)
            total = page_total(answers[page][1]) if answers[page][0] == 200 else None
        last = max(1, self.max_pages if total is None else min(self.max_pages, total))
        ranges = []
        for start in range(1, last + 1, self.per_partition):
            end = min(start + self.per_partition - 1, last)
            # Pages already asked for go along, so no page is asked for twice.
            ranges.append(PageRange(start, end, {p: a for p, a in answers.items() if start <= p <= end}))
        return ranges

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            status, body, fetched_at = partition.answers.get(page) or self._fetch(page)
            yield (fetch_id_of(self.load_id, page), self.load_id, self.merchant_id, page,
                   fetched_at, status, body)


def register_review_feed(spark: SparkSession, transport=None) -> str:
    """Register the ``review_feed`` format with the given transport; returns the format name."""
    chosen = transport if transport is not None else HttpTransport()

    class ReviewFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "review_feed"

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema):
            return ReviewFeedReader(self.options, chosen)

    spark.dataSource.register(ReviewFeed)
    return ReviewFeed.name()


def read_review_feed(spark: SparkSession, base_url: str, merchant_id: str, max_pages: int = 1,
                     since: str | None = None, until: str | None = None, load_id: str | None = None,
                     transport=None, pages_per_partition: int = 1):
    """Landed-page rows fetched from the feed (page 1 up to the cap or the page total)."""
    if int(max_pages) < 1:
        raise ValueError(f"max_pages must be at least 1, got {max_pages}")
    fmt = register_review_feed(spark, transport)
    reader = spark.read.format(fmt).option("base_url", base_url).option("merchant_id", merchant_id)
    reader = reader.option("max_pages", str(int(max_pages))).option("pages_per_partition", str(pages_per_partition))
    for key, value in (("since", since), ("until", until), ("load_id", load_id)):
        if value:
            reader = reader.option(key, value)
    return reader.load()
