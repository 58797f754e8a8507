"""Run schedules and scan windows for the checks."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import (
    ceil_hour_index,
    floor_hour_index,
    datetime_to_hour_index,
)

# Lookback window for one run of the discrepancy or repeated-value check.
SCAN_HOURS = 4

# A live run reads a snapshot of the readings taken this long after its scheduled hour.
COPY_DELAY = timedelta(minutes=5)


def format_run_folder(as_of: datetime) -> str:
    """Return the name of the output folder for one run."""
    return f"run={as_of:%Y%m%d_%H%M%S}"


@dataclass(frozen=True)
class HourlyRuns:
    """A schedule of runs on every full hour from `first` through `last`."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if any(
            ts.minute or ts.second or ts.microsecond for ts in (self.first, self.last)
        ):
            raise ValueError(f"hourly runs start and end on a full hour: {self}")
        if self.first > self.last:
            raise ValueError(f"the first run lies after the last: {self}")

    @property
    def first_hour(self) -> int:
        """The hour index of the first run."""
        return datetime_to_hour_index(self.first)

    @property
    def last_hour(self) -> int:
        """The hour index of the last run."""
        return datetime_to_hour_index(self.last)

    def first_scanning(self, ts: Column) -> Column:
        """Return the hour index of the first run at or after `ts`."""
        return F.greatest(ceil_hour_index(ts), F.lit(self.first_hour))

    def last_scanning(self, ts: Column) -> Column:
        """Return the hour index of the last run whose scan window starts at or before `ts`."""
        return F.least(floor_hour_index(ts) + SCAN_HOURS, F.lit(self.last_hour))

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per run whose scan window covers `ts`, indexed by `hour`."""
        first = self.first_scanning(F.col("ts"))
        last = self.last_scanning(F.col("ts"))
        is_scanned = F.col("ts").isNotNull() & (first <= last)
        return df.withColumn(
            "hour", F.explode(F.when(is_scanned, F.sequence(first, last)))
        )


# Default reporting period for the predefined queries.
DEFAULT_START = datetime(2024, 12, 28)
DEFAULT_AS_OF = datetime(2025, 1, 3, 10)
DEFAULT_RUNS = HourlyRuns(datetime(2024, 12, 28, 1), DEFAULT_AS_OF)
DEFAULT_PAST_RUNS = HourlyRuns(DEFAULT_RUNS.first, DEFAULT_AS_OF - timedelta(hours=1))


def resolve_run_time[T](run_time: T | None, default: T, output: str | None) -> T:
    """Return `run_time`. Only a dry run, with no persisted `output`, may fall back to `default`."""
    if run_time is None and output is not None:
        raise ValueError(
            "a run that is recorded under an output folder must be given its time"
        )
    return default if run_time is None else run_time
