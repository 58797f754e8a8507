import random

import pytest

from feedwarden.llm import duckdb_sql
from feedwarden.llm.corpus import CORPUS_TABLES
from feedwarden.llm.decontamination import (
    PUNCTUATION,
    ContainmentSearchConfig,
    drop_contaminated,
    find_contamination,
)
from feedwarden.llm.queries import benchmark_contamination
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.texts import (
    documents,
    generate_text,
    split_words,
    with_clashing_columns,
    generate_words,
)

BENCHMARK_SCHEMA = CORPUS_TABLES["benchmark"]


def brute_force_contamination(docs, items):
    def tokenize(text):
        return list(
            filter(
                None, (word.lower().strip(PUNCTUATION) for word in split_words(text))
            )
        )

    def shingles(tokens, width):
        return {tuple(tokens[n : n + width]) for n in range(len(tokens) - width + 1)}

    benchmark = [
        (n, shingles(tokenize(text), min(len(tokenize(text)), 5)))
        for n, text in items
        if tokenize(text)
    ]
    for doc_id, text in docs:
        doc_shingles = set().union(
            *(shingles(tokenize(text), width) for width in range(1, 6))
        )
        for item_id, item_shingles in benchmark:
            if 5 * (overlap := len(item_shingles & doc_shingles)) >= 4 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles), overlap, overlap / len(
                    item_shingles
                )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_contamination_matches_brute_force(strained, block_bytes):
    rng = random.Random(1)
    passages = [
        generate_words(rng, size, "bb") for size in (2, 4, 5, 9, 14, 24, 44, 104, 404)
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (None, "Zulu, yankee!"),
        (20, None),
        (21, " ? "),
    ]
    texts = [None, "", "zulu - YANKEE", f"{generate_text(rng, 50_000)} {items[4][1]}"]
    for passage in passages:
        threshold_length = len(passage) - (len(passage) - 4) // 5
        for length in (
            len(passage),
            threshold_length,
            threshold_length - 1,
            len(passage) // 2,
        ):
            excerpt = " ".join(passage[:length]).upper()
            texts.append(
                f"{generate_text(rng, 200)} “{excerpt}” {generate_text(rng, 9)}"
            )
        texts.append(
            " ".join([*passage[:20], *generate_words(rng, 3000), *passage[20:]])
        )
    docs = [*enumerate(texts), (2, texts[2]), (None, texts[2])]

    config = ContainmentSearchConfig(block_bytes=block_bytes)
    result = find_contamination(
        documents(strained, docs),
        make_df(strained, BENCHMARK_SCHEMA, items * 2),
        config,
    )
    assert_rows(result, brute_force_contamination(docs, items))


def test_preserves_uncontaminated_rows(spark):
    rows = [(1, "a b c d e f"), (2, "a b c x e f"), (3, None)]
    docs = with_clashing_columns(documents(spark, rows), "matches")
    items = make_df(spark, BENCHMARK_SCHEMA, [(1, "b c d e f")])
    clean_docs = drop_contaminated(docs, items, ContainmentSearchConfig(block_bytes=5))
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs, docs.where("doc_id > 1").collect())


def test_empty_tables(spark):
    for items in ([], [(1, "?")]):
        assert drop_contaminated(
            documents(spark, [(1, "?")]), make_df(spark, BENCHMARK_SCHEMA, items)
        ).count()
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result = benchmark_contamination(spark, sample_dir)
    assert assert_matches_sql(result, sample_dir, duckdb_sql.BENCHMARK_CONTAMINATION)
