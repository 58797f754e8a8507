"""Read and write spreadsheet-compatible CSV files that round-trip losslessly.

By default, Spark trims whitespace, escapes quotes with backslashes, truncates timestamps to
milliseconds and converts empty strings to null. The options here override all four behaviors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# An unquoted empty field always reads as null. Setting `nullValue` to a sentinel preserves quoted
# empty fields as empty strings. The sentinel uses Unicode non-characters and is never written.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def write_csv(
    df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write `df` as a folder of CSV files, each with a header; `mode` is Spark's save mode."""
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS, lineSep="\n", partitionOverwriteMode="static")
        .partitionBy(*partition_by)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files whose header must match `schema`. Values of the wrong type become null."""
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            nullValue=_NULL_SENTINEL
        )
        .csv(path)
    )
