"""Built-in ingestion queries over a directory of input tables.

Tables are written under `output`, which defaults to a new scratch directory in the workspace.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden.plans.ingest import load
from feedwarden.plans.ingest.merge import MergedReadingsTable, split_by_arrival_date
from feedwarden.schemas import STATION
from feedwarden.sources.tables import Tables, get_history_session, load_telemetry
from feedwarden.sources.yearly import read_yearly, write_yearly
from feedwarden.storage.workspace import new_scratch_path

# A run whose scan window starts in the previous year.
NEW_YEAR_RUN = datetime(2025, 1, 1, 2)


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reading history, enriched for analysis."""
    return load.add_reading_details(*load_telemetry(spark, data_dir))


def readings_validated_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load readings by date, quarantine rows with missing keys, and summarize the outcomes."""
    readings = Tables(spark, data_dir, checked=True).readings()
    return load.summarize_load(
        load.load_readings(readings, output or new_scratch_path(spark, "load"))
    )


def readings_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each day's arrivals into the merged readings table and return the stored result.

    The last batch is replayed to simulate a restart; the replay must be a no-op.
    """
    spark = get_history_session(spark, data_dir)
    table = MergedReadingsTable(
        spark, f"{output or new_scratch_path(spark, 'merge')}/instants"
    )
    batches = split_by_arrival_date(Tables(spark, data_dir).readings())
    for batch in [*batches, *batches[-1:]]:
        table.merge(batch)
    return table.read()


def scan_yearly(
    spark: SparkSession, data_dir: str, as_of: datetime = NEW_YEAR_RUN
) -> DataFrame:
    """Write the readings to yearly tables, then read back the scan window ending at `as_of`."""
    folder = new_scratch_path(spark, "yearly")
    write_yearly(Tables(spark, data_dir).readings(), folder)
    return read_yearly(spark, folder, as_of, until=as_of).select(
        "auto_index", "table_year", STATION, "ts", "source_tag", "attribute_1"
    )
