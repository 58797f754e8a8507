"""Size estimates and related Spark settings, available without scanning the data."""

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Return a size setting in bytes, parsing any unit suffix."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(conf_key))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from the source files; very large if there are none."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
