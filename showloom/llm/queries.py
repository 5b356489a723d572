"""Named queries that run each corpus operator on a full table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.llm import recipe
from showloom.llm.chosen_path import SimilaritySearchConfig
from showloom.llm.class_model import score_documents
from showloom.llm.near_duplicates import find_near_duplicates
from showloom.llm.quality import METRIC_COLUMNS, evaluate_quality
from showloom.llm.rows import assign_fold, sanitize_text
from showloom.llm.sharding import assign_shards, build_uniform_topology, shard_for_key
from showloom.llm.spot_signatures import SpotSigs
from showloom.llm.tables import read_table


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count."""
    mix_plan = recipe.with_mix_plan(read_table(spark, sf_dir, "documents"))
    sampled_words = (F.col("size") * F.size("mix_offsets")).alias("taken")
    first_offset = F.get("mix_offsets", 0).alias("first_offset")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, first_offset
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(sanitize_text("text")).cast("long") + 1).alias("size"),
        F.crc32(sanitize_text("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(documents, build_uniform_topology(recipe.SHARDS))
    grown_shard = shard_for_key(
        F.col("doc_id"), build_uniform_topology(recipe.SHARDS + 1)
    )
    return sharded.withColumn("grown_shard", grown_shard)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = recipe.with_token_ids(read_table(spark, sf_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return document log probabilities from a class trigram model fit on 80% of the corpus."""
    is_holdout = assign_fold("doc_id", recipe.FOLDS).eqNullSafe(
        recipe.SCORING_TEST_FOLD
    )
    scored = score_documents(
        read_table(spark, sf_dir, "documents"), training=~is_holdout
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scored.select("doc_id", is_holdout.alias("held_out"), *metric_cols)


def fingerprint_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SpotSigs fingerprint and near-duplicate class id."""
    clustered = SpotSigs().classes(read_table(spark, sf_dir, "documents"))
    return clustered.select("doc_id", "fingerprint", "class_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components at 85% similarity of five-word shingles."""
    grouped = find_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilaritySearchConfig(threshold=0.85)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return grouped.select("doc_id", "n_shingles", "component_id", is_canonical)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    is_holdout = recipe.is_toxicity_holdout().alias("held_out")
    return recipe.with_toxicity_scores(documents, labels).select(
        "doc_id", is_holdout, "score", "predicted"
    )


def quality_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, line deduplication counts and filter result."""
    evaluated = evaluate_quality(read_table(spark, sf_dir, "documents"))
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        n_removed_lines,
        "removed_words",
    )
