"""Queries that run each corpus operator on the full tables in a dataset directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). For operators that return
text, the query reports sizes and digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
    when,
)

from yieldlab.llm import katz, mixing, quality, sharding, url_filter, warc
from yieldlab.llm.decontamination import flag_contamination
from yieldlab.llm.jaccard_join import JoinSettings, assign_near_duplicate_groups
from yieldlab.llm.suffix_array_dedup import remove_repeated_bytes
from yieldlab.llm.suffix_tree_dedup import remove_repeated_passages
from yieldlab.llm.url_filter import ALLOW, BLOCK, Rule
from yieldlab.llm.words import encode_utf8
from yieldlab.sources.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
NUM_SHARDS = 24
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, learning templates from spam terms in the HTML."""
    pages = read_table(spark, data_dir, "pages")
    classified_df = url_filter.classify_urls(
        pages, url_filter.contains_any_term(col("html")), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    content_length = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, col("payload_sha1"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = katz.train(docs.filter(~held_out))
    train_tokens = lit(model.unigrams.tokens).cast("long").alias("train_tokens")
    return katz.score(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and top similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        col("matches.item_id").alias("item_ids"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    text = encode_utf8(col("text"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    grown_shard = sharding.shard_for_key(
        col("doc_id"), sharding.build_balanced_tree(NUM_SHARDS + 1)
    )
    return sharding.assign_shards(
        docs, sharding.build_balanced_tree(NUM_SHARDS)
    ).select(
        *docs.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
    )


def similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 90% Jaccard threshold on three-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_near_duplicate_groups(
        docs, JoinSettings(shingle_words=3, percent=90)
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and decisions, using documents labelled high quality as the target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_docs = quality.select_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(docs, trusted_docs).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen at an earlier position."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix across all its copies."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    assigned_df = mixing.assign_copies(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return assigned_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word passages found in an earlier document."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)
