"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.corpus import CORPUS_TABLES
from tests.builders import make_arrow_table, make_df

SYLLABLES = {
    "aa": "ka ti mo ru sen ha na mi to ko ri ya shi".split(),
    "bb": "que eau vré lè ç aux oi gn ille ez pla don".split(),
    "cc": "при вет ско го ния жи ль да ще мо".split(),
}

# Column names that the operators use internally for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "row id size count group groups vector cell identity found index file a.b _salt"
)

_LOWER_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(rng, n_words, lang))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_a_to_z(text: str | None) -> str:
    return (text or "").translate(_LOWER_A_TO_Z)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a string column for each internal name and each of `output_columns` to test name collisions."""
    return df.select(
        "*",
        *(
            F.lit("own").alias(name)
            for name in [*INTERNAL_COLUMN_NAMES.split(), *output_columns]
        ),
    )


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
