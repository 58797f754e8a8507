import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwarden.llm.quality import drop_low_quality
from feedwarden.llm.queries import document_quality
from feedwarden.llm.robust_covariance import estimate_group_covariances
from feedwarden.llm.text_statistics import COUNT_COLUMNS, with_text_statistics
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.texts import (
    documents,
    generate_text,
    split_words,
    with_clashing_columns,
    write_corpus,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def brute_force_quality_metrics(text):
    words = split_words(text)
    characters = "".join(words)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    char_predicates = ("#*$%&|<>".__contains__, str.isupper, str.isalpha)
    char_class_counts = (
        sum(map(predicate, characters)) for predicate in char_predicates
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(characters),
        *char_class_counts,
        len(lines),
        n_dup_lines,
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(strained):
    rng = random.Random(1)
    fragments = [
        *["a ", "b ", "a\n"] * 6,
        "A ",
        "É#",
        "\xa0",
        "\r\n",
        "\n\n",
        "<🔆>\t",
        "\x0b",
    ]
    texts = [None, "", " ", None, "\n", generate_text(rng, 100_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    docs_df = with_clashing_columns(documents(strained, enumerate(texts)), "n_words")
    expected = [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        with_text_statistics(docs_df).select("doc_id", *COUNT_COLUMNS), expected
    )


def test_covariance_estimate_is_robust_to_25_percent_clustered_outliers(strained):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([5, -2], covariance, 15_000)
    points = np.concatenate([inliers, rng.normal([8, -5], 0.3, (5000, 2))])
    table = pa.table({"group": ["g"] * len(points), "vector": list(points)})
    vectors_df = strained.createDataFrame(table)
    (estimate,) = estimate_group_covariances(
        vectors_df, F.lit(True), 0.6, [0.01] * 2
    ).collect()

    whitening = np.reshape(estimate.whitening, (2, 2))
    scatter = np.linalg.inv(whitening.T @ whitening)
    assert estimate.centre == pytest.approx([5, -2], abs=0.1)
    assert scatter / scatter[0, 0] == pytest.approx(covariance, abs=0.06)


def test_quality_filter_uses_per_source_baseline_unaffected_by_duplicates(spark):
    rng = random.Random(2)

    def make_prose():
        return generate_text(rng, rng.randint(40, 300))

    def make_tabular():
        return make_prose().replace(" ", " | ")

    valid_rows = [(make_prose(), "aa", "web") for _ in range(400)] + [
        (make_prose(), None, None)
    ]
    valid_rows += [(make_tabular(), "aa", "tables") for _ in range(120)] + [
        (make_prose(), "aa", "tiny")
    ] * 2
    low_quality_rows = [(make_tabular(), "aa", "web")] * 900 + [
        (make_prose(), "aa", "tables")
    ]
    low_quality_rows += [(make_prose().upper(), "aa", "tiny")]
    low_quality_rows += [
        (text, "aa", "web") for text in (None, "", "too short", "ka " * 50)
    ]
    rows = [
        (i if i else None, *row) for i, row in enumerate(valid_rows + low_quality_rows)
    ]

    docs_df = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, rows), "kept", "n_words"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "kept"),
        [(row[0], "own") for row in rows[: len(valid_rows)]],
    )


def test_base_rules_at_threshold_boundaries(spark, tmp_path):
    def make_text(n_words, n_repeated=0):
        return " ".join(
            [*"abcde" * (n_repeated // 5), *map(str, range(n_words - n_repeated))]
        )

    texts = [make_text(9), make_text(10), make_text(49, 10), make_text(50, 10)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    result_df = document_quality(spark, write_corpus(tmp_path, documents=rows))
    expected = [(0, True, False), (1, False, True), (2, True, False), (3, False, True)]
    assert_rows(result_df.select("doc_id", "base_failed", "kept"), expected)


def test_handles_empty_table(spark, tmp_path):
    assert document_quality(spark, write_corpus(tmp_path)).isEmpty()


def test_quality_filter_agrees_with_held_out_labels(spark, larger_sample_dir):
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    scored_df = document_quality(spark, larger_sample_dir).where("NOT base_failed")
    by_label = scored_df.join(labels_df, "doc_id").groupBy("quality")
    retention_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
