import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedwarden.llm.corpus import read_table
from feedwarden.llm.queries import document_shards
from feedwarden.llm.sharding import SlotMap, plan_shards, write_shards
from feedwarden.storage import files
from tests.comparison import assert_rows
from tests.llm.texts import documents, generate_text, with_clashing_columns


def compute_skew_ratio(shard_sizes):
    return max(shard_sizes) * len(shard_sizes) / sum(shard_sizes)


@pytest.mark.parametrize("n_shards", [23, 24, 25, 48])
def test_rebalancing_keeps_data_movement_near_minimum(n_shards):
    slot_sizes = np.random.default_rng(1).lognormal(10, 1, 4096).astype(np.int64)
    before = SlotMap.blank().rebalanced(slot_sizes, 24, 0.01)
    after = before.rebalanced(slot_sizes, n_shards, 0.01)
    moved_fraction = (
        slot_sizes[np.array(before.shards) != after.shards].sum() / slot_sizes.sum()
    )
    assert moved_fraction <= 1.05 * abs(n_shards - 24) / max(n_shards, 24)
    assert compute_skew_ratio(np.bincount(after.shards, slot_sizes, n_shards)) < 1.02


def test_slot_map_version_increments_only_on_change(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(3000)])
    slot_maps = [
        plan_shards(docs_df, str(tmp_path), n_shards) for n_shards in (4, 4, 5)
    ]
    assert (
        slot_maps[0]
        == slot_maps[1]
        != slot_maps[2]
        == SlotMap.load(spark, str(tmp_path))
    )
    assert files.list_partition_values(spark, str(tmp_path), "version") == ["1", "2"]


def test_shards_are_balanced_and_complete_despite_large_duplicate_group(
    strained, tmp_path
):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(1500)]
    texts += (
        [generate_text(rng, 20)] * 900
        + ["twins"] * 5
        + [None, "", generate_text(rng, 3000)]
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs_df = with_clashing_columns(documents(strained, rows), "shard", "position")
    slot_map = plan_shards(docs_df, str(tmp_path / "map"), 6)
    written_rows = (
        write_shards(docs_df, slot_map, str(tmp_path / "data"))
        .orderBy("position")
        .collect()
    )

    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert len({row.shard for row in written_rows if row.text == "twins"}) == 1
    shards = [[row for row in written_rows if row.shard == shard] for shard in range(6)]
    assert (
        compute_skew_ratio(
            [
                sum(len(row.text or "") + 8 for row in shard_rows)
                for shard_rows in shards
            ]
        )
        < 1.01
    )
    for shard, shard_rows in enumerate(shards):
        shard_table = pq.read_table(
            sorted((tmp_path / "data" / f"shard={shard}").glob("*.parquet"))
        )
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert [row.doc_id for row in shard_rows] == shard_table["doc_id"].to_pylist()


def test_handles_empty_table(spark, tmp_path):
    docs_df = documents(spark, [])
    slot_map = plan_shards(docs_df, str(tmp_path / "map"), 4)
    assert set(Counter(slot_map.shards).values()) == {1024}
    assert write_shards(docs_df, slot_map, str(tmp_path / "data")).isEmpty()


def test_document_shards_reports_size_and_checksum_of_every_document(
    spark, larger_sample_dir
):
    docs = read_table(spark, larger_sample_dir, "documents").collect()
    result_df = document_shards(spark, larger_sample_dir)
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 8, zlib.crc32(doc.text.encode()))
        for doc in docs
    ]
    assert_rows(result_df.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = dict(result_df.groupBy("shard").sum("size").collect())
    assert (
        sorted(shard_sizes) == list(range(24))
        and compute_skew_ratio(shard_sizes.values()) < 1.01
    )
