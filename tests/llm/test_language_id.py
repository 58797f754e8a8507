import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwarden.llm.corpus import read_table
from feedwarden.llm.language_id import identify_languages, train_language_model, viterbi
from feedwarden.llm.queries import document_languages
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.texts import SYLLABLES, documents, generate_text, with_clashing_columns

LABELLED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    edge_cases = [
        (None, generate_text(rng, 9), "aa"),
        (50, None, "bb"),
        (51, "zzz", None),
        rows[0],
    ]
    return train_language_model(make_df(spark, LABELLED_DOCS_SCHEMA, rows + edge_cases))


def test_viterbi_matches_brute_force():
    def score_path(scores, labels):
        switches = sum(a != b for a, b in itertools.pairwise(labels))
        return sum(row[label] for row, label in zip(scores, labels)) - 1.5 * switches

    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, *rng.integers(0, 7, 40)])
    scores = rng.normal(0, 2, (offsets[-1], 3))
    labels = viterbi(scores, offsets, 1.5)
    for a, b in itertools.pairwise(offsets):
        best_score = max(
            score_path(scores[a:b], path)
            for path in itertools.product(range(3), repeat=b - a)
        )
        assert score_path(scores[a:b], labels[a:b]) == pytest.approx(best_score)


def test_labels_spans_in_mixed_language_text(spark, model):
    rng = random.Random(2)
    parts = [
        (generate_text(rng, n, lang), lang)
        for n, lang in [(9, "aa"), (40, "bb"), (1, "cc")]
    ]
    text = "🔆 " + ". ".join(part for part, _ in parts)
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert [(text[span.start : span.stop], span.lang) for span in row.spans] == parts
    assert row.lang_pred == "bb" and 0.6 < row.score < 0.95


def test_switch_penalty_prevents_split_on_short_foreign_word(spark, model):
    rng = random.Random(3)
    docs = documents(
        spark, [(1, f"{generate_text(rng, 20)} oi {generate_text(rng, 20)}")]
    )
    assert len(identify_languages(docs, model).first().spans) == 1
    assert len(identify_languages(docs, model, switch_penalty=0.5).first().spans) == 3


def test_handles_edge_case_documents(strained, model):
    long_text = generate_text(random.Random(4), 30_000, "bb")
    texts = [
        None,
        "",
        "12 ?!",
        "\u0301",
        "KATIMO RUSEN",
        "KATIMO RUSEN",
        "変電所",
        long_text,
    ]
    docs = with_clashing_columns(
        documents(strained, [(None, text) for text in texts]), "Score"
    )
    result = identify_languages(docs, model)
    expected = [
        *[("und", 0.0, 0)] * 4,
        *[("aa", 1.0, 1)] * 2,
        ("aa", 1 / 3, 1),
        ("bb", 1.0, 1),
    ]
    assert_rows(result.select("lang_pred", "score", F.size("spans")), expected)
    assert result.columns == [*docs.columns[:-1], "lang_pred", "score", "spans"]
    assert identify_languages(docs.where("text = ''"), model).first().lang_pred == "und"


def test_empty_tables(spark, model):
    untrained = train_language_model(make_df(spark, LABELLED_DOCS_SCHEMA, []))
    assert (
        identify_languages(documents(spark, [(1, "ka")]), untrained).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, larger_sample_dir):
    ground_truth = read_table(spark, larger_sample_dir, "documents")
    held_out = (
        document_languages(spark, larger_sample_dir)
        .where("held_out")
        .join(ground_truth, "doc_id")
    )
    correct, total = held_out.selectExpr(
        "count_if(lang = lang_pred)", "count(*)"
    ).first()
    assert total > 200 and correct / total > 0.98
