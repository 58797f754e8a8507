"""DataFrame helpers for adding output columns to inputs with arbitrary schemas.

All operators follow the same convention: an output column replaces any input column with the same
name, and unrelated columns pass through unchanged.
"""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text a Python worker processes at once. Intermediate arrays use tens of times as much.
CHUNK_BYTES = 2 << 20

_DRAW_BITS = 53


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def pack_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `working_cols`."""
    return df.select(
        F.struct(*map(_quote_identifier, df.columns)).alias("row"), *working_cols
    )


def unpack_columns(packed_df: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the columns nested by `pack_columns` and append `output_cols`."""
    passthrough_cols = _exclude_columns(
        packed_df.schema["row"].dataType.names, output_cols
    )
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *output_cols
    )


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Hash `key_cols` to a uniform value in [0, 1) that is stable across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - _DRAW_BITS) / float(
        2**_DRAW_BITS
    )


class _PickleByValue:
    """Wrapper that unpickles as `value`, even on workers without this package installed."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a `model` of bounded size, together with its code."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _chunk_bounds(sizes: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // chunk_bytes
    return itertools.pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(chunk_ids)]
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split `batches` on row boundaries into chunks with about `chunk_bytes` of `column` data."""
    for batch in batches:
        for start, stop in _chunk_bounds(pc.binary_length(batch[column]), chunk_bytes):
            yield batch.slice(start, stop - start)


def with_text_analysis(
    df: DataFrame,
    column: str,
    analyse: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `analyse` to `column` in chunks and add the output columns defined by `schema`.

    Only `column` is sent to the Python workers. Nulls are passed to `analyse` as empty strings.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def analyse_udf(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        bounds = _chunk_bounds(pc.binary_length(texts), chunk_bytes)
        batches = [
            pa.record_batch(dict(analyse(texts[start:stop])), schema=arrow_schema)
            for start, stop in bounds
        ]
        return pa.concat_batches(batches).to_struct_array()

    # The `inline` generator blocks predicate pushdown on the outputs, which would rerun the UDF.
    passthrough_cols = map(
        _quote_identifier, _exclude_columns(df.columns, output_schema.names)
    )
    return df.select(*passthrough_cols, F.inline(F.array(analyse_udf(column))))
