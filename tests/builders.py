"""Helpers for building small input tables in tests."""

import itertools
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedwarden.schemas import SCADA, TABLE_SCHEMAS

QUARTER_HOUR = timedelta(minutes=15)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_row_ids = itertools.count(2**32)


def at(time_of_day: str, day: str = "2024-01-30") -> datetime:
    """Return `time_of_day` as a datetime, by default on the date the hand-written tests use."""
    return datetime.fromisoformat(f"{day} {time_of_day}")


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema of primitive types."""
    fields = [column.split() for column in schema.split(",")]
    records = [
        dict(zip((name for name, _ in fields), row, strict=True)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_reading(
    station: str | None,
    ts: datetime | None,
    value: float | None,
    source: str | None = SCADA,
    received_at: datetime | None = None,
) -> tuple:
    """Build a `readings` row with the next row id; `received_at` defaults to `ts` plus a minute."""
    arrival_ts = received_at or ts + timedelta(minutes=1)
    return (
        next(_row_ids),
        station,
        ts,
        source,
        value,
        None,
        None,
        None,
        None,
        arrival_ts,
    )


def make_feed(
    station: str, start: datetime, values: str, source: str = SCADA
) -> list[tuple]:
    """Build readings at consecutive 15-minute intervals.

    In `values`, `-` skips a slot, `null` is a null value, and `8+12` is two rows at one timestamp.
    """
    return [
        make_reading(
            station,
            start + slot * QUARTER_HOUR,
            None if value == "null" else float(value),
            source,
        )
        for slot, token in enumerate(values.split())
        if token != "-"
        for value in token.split("+")
    ]
