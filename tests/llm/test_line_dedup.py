import random
import re
from collections import Counter

import pytest

from feedwarden.llm import duckdb_sql
from feedwarden.llm.line_dedup import LineStore
from feedwarden.llm.queries import boilerplate_line_removal
from feedwarden.storage import files
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.texts import (
    documents,
    lower_a_to_z,
    generate_text,
    with_clashing_columns,
    write_corpus,
)


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return lower_a_to_z(line).strip(" \t\n\x0b\x0c\r")

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if counts[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_incremental_dedup_with_compaction_matches_brute_force(strained, tmp_path):
    rng = random.Random(1)
    line_pool = [
        *(generate_text(rng, 3) for _ in range(60)),
        *["Menu", " menu\r", "", " ", "É", "é"] * 3,
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 6))) for _ in range(60)]
    long_text = "\n".join([*map(str, range(30_000)), "MENU"])
    rows = [
        *enumerate([*texts, None, "", "menu", "x\nx\nx\n", long_text]),
        *[(None, "twice\nmenu")] * 2,
    ]

    for batch_index in range(5):
        store = LineStore(
            strained, str(tmp_path / "it's here"), min_documents=3, fan_in=2
        )
        store.add(
            with_clashing_columns(documents(strained, rows[batch_index::5]), "hashes")
        )
    assert list(map(len, store.levels)) == [1, 0, 1]

    cleaned_df = store.drop_frequent(
        with_clashing_columns(documents(strained, rows), "n_lines")
    )
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows, 3),
    )


@pytest.mark.parametrize(
    ("fan_in", "counts_by_run"), [(2, [[1, 1, 2]]), (3, [[1, 1], [1, 1]])]
)
def test_counts_are_summed_across_runs_and_during_compaction(
    spark, tmp_path, fan_in, counts_by_run
):
    store = LineStore(spark, str(tmp_path), min_documents=2, fan_in=fan_in)
    for doc_id in (1, 2):
        store.add(documents(spark, [(doc_id, f"shared\nown {doc_id}")]))
    run_dfs = [
        spark.read.parquet(str(tmp_path / run))
        for level in store.levels
        for run in level
    ]
    assert [
        sorted(row.n_documents for row in run_df.collect()) for run_df in run_dfs
    ] == counts_by_run
    assert len(store.frequent().collect()) == 1
    assert "Exchange" not in get_physical_plan(store.frequent())


def test_interrupted_or_replayed_batch_is_counted_once(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    batch_df = documents(spark, [(1, "shared\nown")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "create_text", fail_write)
        LineStore(spark, str(tmp_path), min_documents=2).add(batch_df)
    store = LineStore(spark, str(tmp_path), min_documents=2)
    store.add(batch_df)
    store.add(batch_df)
    assert store.frequent().isEmpty()

    store.add(documents(spark, [(2, "Shared")]))
    assert_rows(store.drop_frequent(batch_df), [(1, "own", 2, 1)])
    with pytest.raises(ValueError, match="up to 2 documents"):
        LineStore(spark, str(tmp_path), min_documents=5)


def test_batch_uses_sort_merge_join_without_shuffling_stored_runs(spark, tmp_path):
    store = LineStore(spark, str(tmp_path), min_documents=1)
    store.add(documents(spark, [(1, "old")]))
    store.add(documents(spark, [(2, "old\nnew")]))
    assert [
        spark.read.parquet(str(tmp_path / run)).count() for run in store.levels[0]
    ] == [1, 1]

    plan = get_physical_plan(
        store.unsettled(make_df(spark, "line_hash BIGINT", [(1,)]))
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("SortMergeJoin") == 2 and operators.count("Exchange") == 1


def test_boilerplate_line_removal_matches_sql(spark, larger_sample_dir, tmp_path):
    for data_dir in (larger_sample_dir, write_corpus(tmp_path)):
        result_df = boilerplate_line_removal(spark, data_dir)
        assert_matches_sql(result_df, data_dir, duckdb_sql.BOILERPLATE_LINE_REMOVAL)
