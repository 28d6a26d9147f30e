"""Session settings the jobs are tuned for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster.  Shuffles start with many partitions and AQE
# merges them to about 256 MB each, splits skewed join partitions, and turns
# joins whose measured side is small into broadcasts.  Runtime bloom filters let
# a selective side (one shop's reviews) prune the other side before it shuffles.
CLUSTER_SETTINGS = {
    **DEFAULTS,
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "reviewhouse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, AQE (coalescing and skew-join splitting) and no UI."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULTS)
    if master.startswith("local"):
        # A local session keeps its catalog folder out of the working directory.
        conf["spark.sql.warehouse.dir"] = tempfile.mkdtemp(prefix="reviewhouse-warehouse-")
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
