"""Default SparkSession configuration. The jobs also run on any session with adaptive query execution enabled."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions caused by high-volume accounts across multiple tasks at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so very wide projections run faster as several methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Folds, boosting rounds and graph iterations rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "txrisk", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from `spark-submit` or `overrides`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, used to scale range partitioning and salting with the cluster."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
