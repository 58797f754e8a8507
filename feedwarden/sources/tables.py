"""Read the input tables from a folder of Parquet files using their declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from feedwarden import schemas
from feedwarden.operators.sizes import fits_broadcast
from feedwarden.session import get_session_for_table

# Rule and level tables are hand-maintained settings, so a larger table indicates the wrong input.
MAX_SETTINGS_ROWS = 100_000


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a declared schema, raising ValueError if any column is missing.

    By default, Spark fills a missing column with nulls, which would make the checks pass
    silently.
    """
    df = spark.read.schema(schema).parquet(path)
    actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    missing_columns = [column for column in df.columns if column not in actual_columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
    return df


def collect_settings(df: DataFrame) -> list[Row]:
    """Collect a settings table's distinct rows, sorted; raise if over `MAX_SETTINGS_ROWS`."""
    if fits_broadcast(df):
        # A single partition can be deduplicated without a shuffle.
        df = df.coalesce(1)
    rows = df.distinct().limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a settings table may have at most {MAX_SETTINGS_ROWS} distinct rows"
        )
    return sorted(rows)


def create_settings_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of the distinct `rows` as a local relation, which needs no tasks."""
    struct = StructType.fromDDL(schema)
    unique_rows = sorted(set(rows))
    columns = {
        name: [row[index] for row in unique_rows]
        for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


@dataclass(frozen=True)
class Tables:
    """Reader for the tables stored as `<folder>/<name>.parquet`. Reads are not cached.

    With `checked`, a table that is missing a declared column raises an error. This validation
    costs one file footer read per table.
    """

    spark: SparkSession
    folder: str
    checked: bool = False

    def read(self, name: str) -> DataFrame:
        """Read the table `name` using its schema from `schemas.TABLE_SCHEMAS`."""
        path = f"{self.folder}/{name}.parquet"
        schema = schemas.TABLE_SCHEMAS[name]
        if self.checked:
            return read_validated_parquet(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def readings(self) -> DataFrame:
        """Read the raw readings, one row per delivered value."""
        return self.read("readings")

    def stations(self) -> DataFrame:
        """Read the station master data, one row per station."""
        return self.read("stations")

    def contacts(self) -> DataFrame:
        """Read each station's silence alert recipients and their minimum escalation levels."""
        return self.read("contacts")

    def contact_edits(self) -> DataFrame:
        """Read the change log of contact additions and removals."""
        return self.read("contact_edits")

    def status_log(self) -> DataFrame:
        """Read the history of sent silence notifications."""
        return self.read("status_log")

    def feed_inspections(self) -> DataFrame:
        """Read technicians' inspection verdicts for individual feeds and dates."""
        return self.read("feed_inspections")

    def escalation_levels(self) -> DataFrame:
        """Read the minimum gap duration for each escalation level."""
        return self.read("escalation_levels")

    def diff_rules(self) -> DataFrame:
        """Read the candidate settings for the source discrepancy check."""
        return self.read("diff_rules")

    def repeat_rules(self) -> DataFrame:
        """Read the candidate settings for the repeated-value check."""
        return self.read("repeat_rules")


def load_telemetry(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return `(readings, stations)`, in the argument order most jobs expect."""
    tables = Tables(spark, data_dir)
    return tables.readings(), tables.stations()


def get_history_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a session with bounded task sizes for processing all readings in `data_dir`."""
    return get_session_for_table(Tables(spark, data_dir).readings())
