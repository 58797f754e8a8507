"""Report text formatting and normalization of manually entered values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title and subject templates. Recipients' email filters depend on this wording.
DISCREPANCY_TITLE = "%s %s %.1f%% [%s]"
REPEAT_TITLE = "%s_%s: %s (%d repeats)"
AXIS_LABEL = "Timestamp on %s"
SPAN_SUBJECT = "DATA ALERTS: %s (%s to %s)"


def format_time(ts: Column, separator: str = ":") -> Column:
    """Format `ts` as `HH:mm`, with a configurable separator."""
    hour, minute = (
        F.lpad(extract(ts).cast("string"), 2, "0") for extract in (F.hour, F.minute)
    )
    return F.concat(hour, F.lit(separator), minute)


def format_date(ts: Column, pattern: str) -> Column:
    """Format the date of `ts` using a Spark date pattern."""
    return F.date_format(ts.cast("date"), pattern)


def format_span_filename(start: Column, end: Column) -> Column:
    """Format a time span as a file name, such as `20250103_0600_to_20250103_1000`."""
    start_text, end_text = (
        F.concat(format_date(ts, "yyyyMMdd_"), format_time(ts, separator=""))
        for ts in (start, end)
    )
    return F.concat(start_text, F.lit("_to_"), end_text)


def format_span_subject(check_name: Column, start: Column, end: Column) -> Column:
    """Format the subject line of a check's notification."""
    return F.format_string(
        SPAN_SUBJECT, check_name, format_time(start), format_time(end)
    )


def format_axis_label(ts: Column) -> Column:
    """Format a chart's time axis label, such as `Timestamp on January 03`."""
    return F.format_string(AXIS_LABEL, format_date(ts, "MMMM dd"))


def format_discrepancy_title(
    station: Column, name: Column, pct: Column, agg_names: Column
) -> Column:
    """Format a source discrepancy title; `agg_names` is the array of aggregates that alerted."""
    return F.format_string(
        DISCREPANCY_TITLE,
        station,
        F.coalesce(name, F.lit("")),
        pct,
        F.array_join(agg_names, ","),
    )


def format_repeat_title(
    station: Column, name: Column, source: Column, longest_run: Column
) -> Column:
    """Format the title of a repeated-value alert."""
    return F.format_string(
        REPEAT_TITLE, station, F.coalesce(name, F.lit("")), source, longest_run
    )


def normalize_code(code: Column) -> Column:
    """Trim and uppercase an id or type to match the master data; return null if blank."""
    return F.nullif(F.upper(F.trim(code)), F.lit(""))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address; return null if blank."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))
