"""Full load of raw readings, and enrichment for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import reading_date
from feedwarden.functions.power import finite_or_null, is_solar_night
from feedwarden.operators.readings import (
    has_reading_key,
    select_power,
    with_station_columns,
)
from feedwarden.schemas import STATION, STATION_DETAIL_COLUMNS


def _validation_outcome() -> Column:
    return (
        F.when(F.col(STATION).isNull(), "no_station")
        .when(F.col("ts").isNull(), "no_time")
        .when(F.col("source_tag").isNull(), "no_source")
        .otherwise("accepted")
    )


def load_readings(readings: DataFrame, output: str) -> DataFrame:
    """Write readings partitioned by date, quarantining any with no station, timestamp or source.

    Overwrites `<output>/accepted_readings` and `<output>/quarantine`. Returns the union of both
    stored tables, with each row's `outcome`.
    """
    spark = readings.sparkSession
    cleaned = readings.withColumn("attribute_1", finite_or_null(F.col("attribute_1")))
    accepted = cleaned.where(has_reading_key()).select("*", reading_date())
    rejected = cleaned.where(~has_reading_key()).withColumn(
        "outcome", _validation_outcome()
    )

    accepted_path = f"{output}/accepted_readings"
    quarantine_path = f"{output}/quarantine"
    writer = accepted.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("reading_date").parquet(accepted_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)

    stored = spark.read.schema(accepted.schema).parquet(accepted_path)
    quarantined = (
        spark.read.schema(rejected.schema)
        .parquet(quarantine_path)
        .select("*", reading_date())
    )
    return stored.withColumn("outcome", F.lit("accepted")).unionByName(quarantined)


def summarize_load(loaded: DataFrame) -> DataFrame:
    """Summarize the output of `load_readings` by outcome and date."""
    return loaded.groupBy("outcome", "reading_date").agg(
        F.count("*").alias("num_rows"),
        F.count("attribute_1").alias("num_valued"),
        F.min("auto_index").alias("min_index"),
        F.max("auto_index").alias("max_index"),
    )


def add_reading_details(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Enrich each reading with rounded power, station details and a solar-night flag."""
    night_flag = is_solar_night(F.col("energy_type"), F.col("ts")).alias(
        "is_solar_night"
    )
    return with_station_columns(select_power(readings), stations).select(
        "auto_index",
        STATION,
        "ts",
        "source_tag",
        "power",
        *STATION_DETAIL_COLUMNS,
        night_flag,
    )
