import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedwarden.llm import duckdb_sql
from feedwarden.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from feedwarden.llm.parity_sketch import (
    JaccardThreshold,
    hamming_distances,
    parity_sketches,
    sketch_blocks,
)
from feedwarden.llm.queries import near_duplicate_groups
from feedwarden.llm.ragged import Ragged
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.texts import (
    documents,
    lower_a_to_z,
    split_words,
    with_clashing_columns,
    generate_words,
)

HASHES = st.sets(st.integers(1, 2**64 - 1), max_size=12)

# Worst case: 40 hashes whose ten largest blocks are exactly those where a similar set differs.
FULL_BLOCKS = {n << 59 | n + 1 << bit for n in range(10) for bit in (10, 20)}
THIN_BLOCKS = {n << 59 for n in range(10, 30)}


def shingles(text):
    tokens = split_words(lower_a_to_z(text))
    return frozenset(
        tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
    )


def similarity(a, b):
    overlap = len(a & b)
    return Fraction(overlap, len(a) + len(b) - overlap or 1)


def brute_force_clusters(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        if similarity(shingle_sets[a], shingle_sets[b]) >= Fraction(4, 5):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if old == high else old for doc_id, old in component.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component[doc_id])
        for doc_id in shingle_sets
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(1, 2**64 - 1), min_size=1, max_size=70), HASHES, HASHES)
@example(FULL_BLOCKS | THIN_BLOCKS, set(), {n << 59 | 9 for n in range(10)})
def test_sketch_filters_have_no_false_negatives(shared, only_a, only_b):
    a, b = shared | only_a, shared | only_b
    values = np.array([*sorted(a), *sorted(b)], np.uint64)
    hash_sets = Ragged.of_lengths(values, np.array([len(a), len(b)]))
    sketches = parity_sketches(hash_sets, np.array([5, 5]))
    assert hamming_distances(sketches[0], sketches[1][None])[0] <= len(a ^ b)

    if 5 * len(a & b) >= 4 * len(a | b):
        blocks = sketch_blocks(hash_sets, JaccardThreshold.of(0.8))
        signatures = blocks.fullest()
        frequencies = Counter(signatures.values)
        n_unique = [
            sum(frequencies[signature] == 1 for signature in row) for row in signatures
        ]
        assert set(blocks.owner[n_unique <= blocks.slack]) == {0, 1}


def make_edge_case_texts(rng):
    def mutate(words):
        pos = rng.randrange(len(words))
        return [
            *words[:pos],
            *generate_words(rng, rng.randrange(3)),
            *words[pos + rng.randrange(3) :],
        ]

    variants = [generate_words(rng, 70)]
    template = generate_words(rng, 60)
    for _ in range(250):
        variants.append(mutate(rng.choice(variants)))
    texts = variants + [mutate(mutate(template)) for _ in range(120)]
    prefix = generate_words(rng, 50)
    sliding_source = generate_words(rng, 90)
    texts += [prefix + generate_words(rng, rng.randrange(2, 30)) for _ in range(80)]
    texts += [sliding_source[start : start + 40] for start in range(0, 50, 3)]
    # Pairs exactly at and just below the threshold, on both sides of band boundaries.
    for size in (4, 12, 16, 28, 32, 52, 64, 120, 256):
        for extra in (0, 1):
            text = generate_words(rng, size + size // 4 + 4 + extra)
            texts += [text, text[: size + 4]]
    long_text = generate_words(rng, 40_000)
    return [
        " ".join(text)
        for text in [*texts, long_text, mutate(long_text), *[variants[0]] * 150]
    ]


def test_components_match_brute_force(strained, monkeypatch):
    monkeypatch.setattr("feedwarden.llm.sketch_tiles._TILE_ROWS", 8)
    rng = random.Random(1)
    texts = make_edge_case_texts(rng) + [
        None,
        None,
        "",
        " \n",
        "Ka ti",
        "ka\tTI ",
        "É",
        "é",
        "ka " * 9,
    ]
    rng.shuffle(texts)
    rows = [(index - 5, text) for index, text in enumerate(texts)]
    assert_rows(
        near_duplicate_components(documents(strained, rows)), brute_force_clusters(rows)
    )


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    rows = list(enumerate(make_edge_case_texts(random.Random(2))))
    canonical_ids = {shingles(text): doc_id for doc_id, text in reversed(rows)}
    pairs = itertools.combinations(sorted(canonical_ids, key=canonical_ids.get), 2)
    scored_pairs = (
        (canonical_ids[a], canonical_ids[b], similarity(a, b)) for a, b in pairs
    )

    membership, edges = jaccard_join(documents(spark, rows), similarity=0.7)
    assert_rows(
        edges, [(a, b, float(s)) for a, b, s in scored_pairs if s >= Fraction(7, 10)]
    )
    expected = [(doc_id, canonical_ids[shingles(text)]) for doc_id, text in rows]
    assert_rows(membership.drop("n_shingles"), expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A B"),
        (5, "x"),
        (5, "y"),
        (None, "a b"),
        (6, None),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (7, None)]), "component_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(3, "a b"), (5, "y"), (None, "a b"), (6, None), (7, None)]
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert near_duplicate_components(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    groups = near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, duckdb_sql.NEAR_DUPLICATE_GROUPS)
    assert not groups.where("doc_id <> component_id").isEmpty()
