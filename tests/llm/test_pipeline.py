import random

import corpus_pipeline
from feedwarden.llm.corpus import CORPUS_TABLES
from feedwarden.storage.workspace import materialize
from tests.builders import make_df
from tests.llm.texts import generate_text, with_clashing_columns, write_corpus


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 20)
    clean = [*(generate_text(rng, 150) for _ in range(199)), generate_text(rng, 8000)]
    low_quality = [None, "", "ka " * 90, generate_text(rng, 150).replace(" ", "### ")]
    duplicates = [clean[0], f"{clean[1]} ka"]
    contaminated = [
        f"{generate_text(rng, 100)} {benchmark_text} {generate_text(rng, 50)}"
    ]
    texts = clean + contaminated + duplicates + low_quality
    sources = ["a", "a", "b", None]
    rows = [
        (doc_id, text, "aa", rng.choice(sources), None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, generate_text(rng, 150), None, "a", None)]
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_text)])

    docs_df = with_clashing_columns(
        make_df(spark, CORPUS_TABLES["documents"], rows), "topic", "kept"
    )
    input_columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage.append(
            sorted(
                -1 if row.doc_id is None else row.doc_id for row in docs_df.collect()
            )
        )

    assert ids_by_stage[:3] == [
        sorted([*range(-1, 203), 5]),
        [*range(-1, 201)],
        [*range(-1, 200)],
    ]
    assert (
        set(ids_by_stage[3]) < set(ids_by_stage[2]) and 70 < len(ids_by_stage[3]) < 140
    )
    assert ids_by_stage[4] == ids_by_stage[3] and docs_df.columns == [
        *input_columns,
        "virtual_slot",
        "shard",
        "position",
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
