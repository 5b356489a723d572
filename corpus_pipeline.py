"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. Its result is materialized as Parquet and read back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.llm import recipe
from showloom.llm.mixing import apply_mix_plan
from showloom.llm.near_duplicates import find_near_duplicates, deduplicate_components
from showloom.llm.quality import evaluate_quality, apply_quality_filter
from showloom.llm.tables import read_table, sparing_extra_columns
from showloom.sources.scratch import materialize


@sparing_extra_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return recipe.with_toxicity_scores(
        docs, read_table(spark, sf_dir, "labels")
    ).filter("predicted = 0")


@sparing_extra_columns
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, with per-source boilerplate lines removed."""
    return apply_quality_filter(evaluate_quality(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@sparing_extra_columns
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return deduplicate_components(find_near_duplicates(docs))


@sparing_extra_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document zero, one or two times."""
    return apply_mix_plan(recipe.with_mix_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    token_cols = ("n_tokens", "token_ids", "ids_sha256", "decoded_sha256")
    return recipe.with_token_ids(docs).select("doc_id", "lang", "source", *token_cols)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
