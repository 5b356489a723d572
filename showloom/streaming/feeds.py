"""Parquet sources for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showloom.sources.files import count_matches
from showloom.sources.scratch import scratch_path


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.option("recursiveFileLookup", True).parquet(path)


def replay(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of micro-batches, for backfills or testing.

    A table with at least ``num_batches`` files is streamed in place. Otherwise its rows are first
    hash-partitioned, unchanged, into a scratch directory, with each task writing one file per batch.
    """
    num_files = count_matches(spark, f"{path}/*.parquet")
    if num_files < num_batches:
        source_df = spark.read.schema(schema).parquet(path)
        path = scratch_path(spark, "replay")
        bucket = F.pmod(F.xxhash64(schema.names[0]), F.lit(num_batches))
        source_df.withColumn("deal", bucket).write.partitionBy("deal").parquet(path)
        num_files = count_matches(spark, f"{path}/*/*.parquet")
    return read_parquet_stream(
        spark, path, schema, max(1, -(-num_files // num_batches))
    )
