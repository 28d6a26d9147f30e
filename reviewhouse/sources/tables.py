"""Readers for the landed and stored Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reviewhouse.schemas import STORED_SCHEMAS

LANDED = ("review_pages", "rating_lookups", "load_runs", "feed_answers", "rating_answers", "survey_reviews")

# Landed tables whose rows carry whole JSON pages: parsing dominates their cost,
# so a scan with fewer splits than cores is spread out by its key first.
SPREAD_KEYS = {"review_pages": "fetch_id"}
STORED = tuple(STORED_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table, or an empty typed table when it does not exist yet.

    A first load without ratings writes no catalog table; staging then sees an
    empty catalog instead of failing.
    """
    try:
        return read_table(spark, folder, name)
    except AnalysisException:
        return spark.createDataFrame([], STORED_SCHEMAS[name])


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` over all cores when its scan has fewer splits.

    Large inputs already have more file splits than cores and are returned
    unchanged; small, compute-heavy ones (a few big JSON pages) would
    otherwise be parsed by a single task.  Hash partitioning on a key keeps
    the placement deterministic when a task is retried.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


class Tables:
    """The landed and stored tables of one folder, read lazily by name.

    ``stored_folder`` keeps the stored tables apart from the landed ones (for
    example freshly fetched responses loaded into an existing store).
    """

    def __init__(self, spark: SparkSession, folder: str, stored_folder: str | None = None):
        self.spark = spark
        self.folder = folder
        self.stored_folder = stored_folder or folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in STORED:
            # Only a catalog, or a store that no load has written yet, may be missing.
            new_store = self.stored_folder != self.folder
            read = read_optional if new_store or name == "bronze_product_ratings" else read_table
            return read(self.spark, self.stored_folder, name)
        if name in LANDED:
            df = read_table(self.spark, self.folder, name)
            return spread(df, SPREAD_KEYS[name]) if name in SPREAD_KEYS else df
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.stored_folder if name in STORED else self.folder, name)
