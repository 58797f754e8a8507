"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.llm.corpus import read_table
from feedwarden.llm.decontamination import drop_contaminated
from feedwarden.llm.frames import pack_columns, unpack_columns
from feedwarden.llm.jaccard_join import drop_near_duplicates
from feedwarden.llm.mixing import fit_mixture, with_selection, with_tokens_and_topic
from feedwarden.llm.quality import drop_low_quality
from feedwarden.llm.queries import MIXTURE_SHARE, MIXTURE_TARGETS, N_SHARDS
from feedwarden.llm.sharding import plan_shards, write_shards
from feedwarden.storage.workspace import materialize, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id in each group.

    Rows with a null id or no words are retained.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table; null texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic.

    A null source or language is its own category. Rows with the same id use the same random draw.
    """
    annotated_df = with_tokens_and_topic(
        pack_columns(docs, "doc_id", "text", "lang", "source")
    )
    mixture = fit_mixture(annotated_df, MIXTURE_TARGETS, MIXTURE_SHARE)
    return unpack_columns(with_selection(annotated_df, mixture).where("selected"))


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to a shard, and return it with `virtual_slot`, `shard` and `position`."""
    shard_dir = new_scratch_path(spark, "shards")
    return write_shards(
        docs, plan_shards(docs, f"{shard_dir}/map", N_SHARDS), f"{shard_dir}/data"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", sample_mixture),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output to shared storage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
