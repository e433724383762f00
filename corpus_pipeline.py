"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the dataset directory. All stages
except the last preserve the input columns. Null, empty, long and duplicate rows are handled as
documented by each stage's operator in ``yieldlab.llm``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from yieldlab.llm.decontamination import flag_contamination
from yieldlab.llm.jaccard_join import drop_near_duplicates
from yieldlab.llm.mixing import assign_copies, explode_copies, cyclic_weights
from yieldlab.llm.quality import evaluate_quality, select_trusted_documents
from yieldlab.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, read_table
from yieldlab.llm.sharding import assign_shards, build_balanced_tree
from yieldlab.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, too short, repetitive or dissimilar to the trusted set."""
    docs_and_labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        _pack_rows(docs, "text"), select_trusted_documents(*docs_and_labels)
    )
    return evaluated_df.filter("kept").select("doc.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = flag_contamination(
        _pack_rows(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source's share of words matches its weight."""
    assigned_df = assign_copies(
        _pack_rows(docs, "text", "source"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return explode_copies(assigned_df).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within that shard."""
    return assign_shards(docs, build_balanced_tree(NUM_SHARDS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing to Parquet after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct to avoid name conflicts."""
    return docs.select(*input_columns, struct("*").alias("doc"))
