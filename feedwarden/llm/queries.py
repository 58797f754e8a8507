"""Predefined queries over a directory of corpus tables, one per operator."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm import chat_format
from feedwarden.llm.corpus import read_table
from feedwarden.llm.decontamination import find_contamination
from feedwarden.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from feedwarden.llm.jaccard_join import near_duplicate_components
from feedwarden.llm.language_id import identify_languages, train_language_model
from feedwarden.llm.line_dedup import LineStore
from feedwarden.llm.mixing import (
    Target,
    TemperedTarget,
    fit_mixture,
    with_selection,
    with_tokens_and_topic,
)
from feedwarden.llm.quality import fit_quality_model, with_quality_flags
from feedwarden.llm.sharding import plan_shards, record_size, write_shards
from feedwarden.llm.text_statistics import with_text_statistics
from feedwarden.llm.token_files import TokenFormat, read_token_files, write_token_files
from feedwarden.operators.batches import split_into_batches
from feedwarden.storage.workspace import materialize, new_scratch_path

# Sample half of all tokens, upweighting rare topics, languages and especially sources.
MIXTURE_TARGETS = {
    "topic": TemperedTarget(0.8),
    "lang": TemperedTarget(0.7),
    "source": TemperedTarget(0.5),
}
MIXTURE_SHARE = 0.5

N_SHARDS = 24


def chat_round_trip(
    turns_df: DataFrame,
    template: chat_format.ChatTemplate = chat_format.INSTRUCTION_TEMPLATE,
) -> DataFrame:
    """Format `turns_df`, parse the output back, and summarize the result per conversation.

    `turns_sha256` hashes the role and text of each turn, each followed by a newline. `loss_sha256`
    hashes the unescaped text selected by the loss mask. Partial digests cannot be merged, so this
    query aggregates each conversation into a single row.
    """
    conversations_df = chat_format.assemble_conversations(
        chat_format.format_turns(turns_df, template), template
    )
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = conversations_df.withColumns(
        {
            "turns": chat_format.parse_turns(F.col("text"), template),
            "learned": F.array_join(F.transform(loss_texts, template.unescape), ""),
        }
    )
    serialized_turns = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "is_valid",
        "first_bad_turn",
        F.col("text").alias("formatted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, excluding the 25% `held_out` from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark item that appears in a document."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's location and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    token_format = TokenFormat(tokenizer_path, end_id=1)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, token_format
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, using a model trained on pages whose markup labels it."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, train_content_model(label_by_markup(pages_df))
    )
    return extracted_df.drop("html").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    targets: Mapping[str, Target] = MIXTURE_TARGETS,
    keep_share: float = MIXTURE_SHARE,
) -> DataFrame:
    """Return each document's calibrated sampling probability and mixture selection flag."""
    annotated_df = with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    annotated_df = materialize(annotated_df.drop("text", "n_chars"))
    return with_selection(annotated_df, fit_mixture(annotated_df, targets, keep_share))


def boilerplate_line_removal(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    n_batches: int = 4,
) -> DataFrame:
    """Remove lines shared by ten or more documents and summarize each document's remaining text.

    Documents are added to the line store in `n_batches` consecutive `doc_id` ranges.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    line_store = LineStore(
        spark,
        store_path or new_scratch_path(spark, "lines"),
        min_documents=10,
        fan_in=3,
    )
    for batch_df in [
        *split_into_batches(docs, "doc_id", n_batches),
        docs.where(F.col("doc_id").isNull()),
    ]:
        line_store.add(batch_df)
    return (
        line_store.drop_frequent(docs)
        .withColumn("kept_sha256", F.sha2("text", 256))
        .drop("text")
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Write all documents to shards balanced by byte size, then read back each one's location.

    `slot` is the document's position within its shard. Shards cannot be derived from the ID alone,
    so `grown_shard`, the assignment after adding one more shard, is null.
    """
    docs = read_table(spark, data_dir, "documents")
    output_path = output_dir or new_scratch_path(spark, "shards")
    sharded_df = write_shards(
        docs, plan_shards(docs, f"{output_path}/map", n_shards), f"{output_path}/data"
    )
    return sharded_df.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    stats_df = with_text_statistics(read_table(spark, data_dir, "documents"))
    stats_df = materialize(stats_df.drop("text", "n_chars"))
    return with_quality_flags(stats_df, fit_quality_model(stats_df)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )
