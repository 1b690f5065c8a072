"""Spark session setup for the jobs. These settings affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from adaptive
    # query execution (AQE) unless the sizes of skewed blocks are recorded individually.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting the fact tables when shuffle statistics show that
    # every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A micro-batch or an iteration can generate more classes than the default codegen cache size
    # of 100, which would force them all to be recompiled every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "fieldops", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The master and resources come from ``spark-submit``."""
    merged_settings = _SETTINGS | dict(settings or {})
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()
