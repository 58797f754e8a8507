import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwarden.llm.mixing import (
    TemperedTarget,
    fit_mixture,
    rake,
    with_selection,
    with_tokens_and_topic,
)
from feedwarden.llm.queries import source_mixture
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.texts import documents, with_clashing_columns

DOCS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, topic INT, n_tokens BIGINT"


def compute_shares(df, column, weight):
    totals = dict(df.groupBy(column).agg(F.sum(weight)).collect())
    return {
        value: total / sum(totals.values()) for value, total in totals.items() if total
    }


def test_raking_matches_both_margins_and_preserves_odds_ratio():
    token_counts = np.array([400.0, 100.0, 200.0, 300.0])
    margins = [([0, 0, 1, 1], [60.0, 40.0]), ([0, 1, 0, 1], [50.0, 50.0])]
    probabilities, _ = rake(
        token_counts, [tuple(map(np.array, margin)) for margin in margins]
    )
    assert token_counts * probabilities == pytest.approx([40, 20, 10, 30], abs=1e-3)


def test_sample_matches_three_target_distributions_regardless_of_partitioning(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = rng.choice(["web"] * 6 + ["books", "code", None, "spam"])
        lang = rng.choice(
            ["aa", "bb"] if source == "books" else ["aa", "aa", "aa", "bb"]
        )
        rows.append((doc_id, source, lang, rng.choice([0, 0, 1]), rng.randint(1, 200)))
    docs_df = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows), "probability")
    targets = {
        "source": {"web": 0.4, "books": 0.3, "code": 0.2, None: 0.1},
        "lang": {"aa": 0.6, "bb": 0.4},
        "topic": TemperedTarget(0),
    }
    mixture = fit_mixture(docs_df, targets, keep_share=0.25)
    selection_df = with_selection(docs_df, mixture)
    for column, target_shares in {**targets, "topic": {0: 0.5, 1: 0.5}}.items():
        expected_shares = compute_shares(
            selection_df, column, F.col("n_tokens") * F.col("probability")
        )
        assert expected_shares == pytest.approx(target_shares, abs=1e-5)
        sampled_shares = compute_shares(
            selection_df.where("selected"), column, "n_tokens"
        )
        assert sampled_shares == pytest.approx(target_shares, abs=0.02)
    assert compute_shares(selection_df, "selected", "n_tokens")[True] == pytest.approx(
        0.25, abs=0.01
    )
    assert selection_df.exceptAll(
        with_selection(docs_df.repartition(5), mixture)
    ).isEmpty()


def test_rare_source_is_fully_sampled_and_other_sources_cover_shortfall(spark):
    rows = [(1, "rare", None, None, 10), *[(None, "web", None, None, 495)] * 2]
    docs_df = make_df(spark, DOCS_SCHEMA, [*rows, (3, "x", None, None, None)])
    selection_df = with_selection(
        docs_df, fit_mixture(docs_df, {"source": TemperedTarget(0)}, keep_share=0.505)
    )
    expected = [("rare", 1.0), ("web", 0.5), ("web", 0.5), ("x", 0.0)]
    assert_rows(selection_df.select("source", "probability"), expected)


def test_warns_on_conflicting_targets(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(1, "a", "aa", 0, 100), (2, "b", "bb", 0, 100)]
    )
    with pytest.warns(UserWarning, match="off by 40"):
        fit_mixture(
            docs_df,
            {"source": {"a": 9, "b": 1}, "lang": TemperedTarget(0)},
            keep_share=0.1,
        )


def test_token_count_and_topic_use_full_text(spark):
    texts = [
        None,
        " ",
        "a b",
        "quarry " * 100_000 + "harbour " * 100_001,
        "the HARBOUR",
    ]
    rows = (
        with_tokens_and_topic(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows] == [0, 0, 2, 200_001, 2]
    assert [row.topic for row in rows[:3]] == [None] * 3 and rows[3].topic == rows[
        4
    ].topic


def test_handles_empty_table(spark):
    docs_df = make_df(spark, DOCS_SCHEMA, [])
    assert with_selection(
        docs_df, fit_mixture(docs_df, {"lang": TemperedTarget(1)}, 0.5)
    ).isEmpty()


def test_source_mixture_samples_half_of_tokens_in_expectation(spark, larger_sample_dir):
    selection_df = source_mixture(spark, larger_sample_dir)
    (token_share,) = selection_df.selectExpr(
        "sum(n_tokens * probability) / sum(n_tokens)"
    ).first()
    assert token_share == pytest.approx(0.5)
