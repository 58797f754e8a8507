"""Built-in queries that produce generation data products from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.clock import reading_date
from feedwarden.periods import DEFAULT_AS_OF, DEFAULT_START, HourlyRuns
from feedwarden.plans.generation.peers import (
    PeerSearchConfig,
    build_load_curves,
    find_nearest_peers,
)
from feedwarden.plans.generation.series import build_power_series, flag_invalid_readings
from feedwarden.sources.tables import get_history_session, load_telemetry
from feedwarden.storage.workspace import materialize, new_scratch_path, temporary_stages


def validated_generation_series(
    spark: SparkSession,
    data_dir: str,
    first: datetime = DEFAULT_START,
    last: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write one power value per station and 15-minute slot, and return the stored table.

    Overwrites `<output>/generation` (partitioned by date) and `<output>/rejected_readings`.
    """
    spark = get_history_session(spark, data_dir)
    readings, stations = load_telemetry(spark, data_dir)
    output = output or new_scratch_path(spark, "generation")
    with temporary_stages():
        flagged_readings = materialize(
            flag_invalid_readings(readings, stations, first, last)
        )
        rejected = flagged_readings.where(F.col("reason").isNotNull())
        rejected.write.mode("overwrite").parquet(f"{output}/rejected_readings")
        series = build_power_series(flagged_readings, stations, first, last)
        with_date = series.select("*", reading_date(F.col("slot_start")))
        writer = with_date.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("reading_date").parquet(f"{output}/generation")
    return (
        spark.read.schema(with_date.schema)
        .parquet(f"{output}/generation")
        .select(series.columns)
    )


def peer_stations(
    spark: SparkSession,
    data_dir: str,
    hours: HourlyRuns = HourlyRuns(DEFAULT_START, DEFAULT_AS_OF),
    min_hours: int = 96,
    search: PeerSearchConfig = PeerSearchConfig(),
) -> DataFrame:
    """Find each station's nearest peers (five by default), a second source if it has no meter."""
    return find_nearest_peers(
        build_load_curves(*load_telemetry(spark, data_dir), hours, min_hours), search
    )
