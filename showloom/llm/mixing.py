"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative size of its queue up to and including it, divided by the source's target. Sorting by that
time merges the queues into one stream that has the target proportions throughout, and the mix is
the prefix of that stream that fits the budget. Only ids and sizes are sorted, and range
partitioning spreads a large source across as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.literals import typed_literal
from showloom.llm.rows import join_results, column, row_key, word_count
from showloom.operators.joins import skew_join
from showloom.operators.ordered import with_sequential_index
from showloom.sources.scratch import materialize, materialize_with_metrics


def _source_join_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(column(source_col).alias("source")).alias("queue")


def _with_cumulative_load(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``through``, the inclusive running total of ``load``. The sort key must be unique."""

    def append_running_total(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            loads = batch["load"].to_numpy()
            yield batch.append_column(
                "through", pa.array(running_total + np.cumsum(loads))
            )
            running_total += loads.sum()

    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    with_partition_id = sorted_df.withColumn("slice", F.spark_partition_id())
    schema = with_partition_id.withColumn("through", F.col("load")).schema
    local_sums = materialize(
        with_partition_id.mapInArrow(append_running_total, schema), "queue"
    )
    partition_totals = dict(local_sums.groupBy("slice").agg(F.sum("load")).collect())
    partition_offsets = accumulate(
        (partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))),
        initial=0,
    )
    offset = typed_literal(list(partition_offsets), "array<bigint>")[F.col("slice")]
    return local_sums.withColumn("through", F.col("through") + offset).drop("slice")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its capacity."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_exhausted = capacity <= weight * scale
        exhausted_capacity, remaining_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_scale = (
            (budget - (exhausted_capacity or 0)) / remaining_weight
            if remaining_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * scale)
            )
        scale = next_scale


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` by cycling through ``pattern``, in code point order, null last."""
    sources = docs.select(column(source_col).alias("source")).distinct()
    ranked = with_sequential_index(
        sources.withColumn("last", F.isnull("source")), ["last", "source"], "n"
    )
    weight = typed_literal(list(pattern), "array<double>")[F.col("n") % len(pattern)]
    return ranked.select(F.col("source").alias(source_col), weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the document's ``mix_offsets``.

    The offsets are the document's start positions in the mix: none if it is excluded, and at most
    ``max_epochs``. The mix size is ``budget_share`` times the corpus size, to within half a
    document. Sizes are word counts unless ``size`` provides another measure of the text.

    ``weights`` must have the source column and a ``weight``. Null is treated as a separate source.
    Sources without a positive weight and documents of null or zero size are excluded. Rows with
    the same id, source and text all count, and are included or excluded together. The seeded
    shuffle breaks ties, so the result does not depend on partitioning.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share cannot be negative, and max_epochs must be at least 1"
        )
    key = row_key(id_col, source_col, text_col)
    size = F.greatest(
        word_count(text_col) if size is None else size.cast("long"), F.lit(0)
    )
    rows = docs.select(
        key.alias("key"), _source_join_key(source_col), size.alias("size")
    )
    doc_sizes, corpus_metrics = materialize_with_metrics(
        rows.groupBy("key", "queue").agg(
            F.max("size").alias("size"), F.sum("size").alias("load")
        ),
        "sizes",
        size=F.zeroifnull(F.sum("load")),
    )
    budget = budget_share * corpus_metrics["size"]

    source_weights = weights.groupBy(_source_join_key(source_col)).agg(
        F.sum("weight").alias("weight")
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("load").alias("source_size"))
    sources = sources.join(source_weights, "queue", "left")
    sources = sources.withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    sources = _with_targets(materialize(sources, "sources"), budget, max_epochs)

    epoch = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch")
    doc_epochs = doc_sizes.filter("load > 0").select("key", "queue", "load", epoch)
    shuffled = doc_epochs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    queued = _with_cumulative_load(shuffled, ["queue", "epoch", "draw", "key"])
    queue_starts = queued.groupBy("queue").agg(
        F.min(F.col("through") - F.col("load")).alias("start")
    )
    active_sources = materialize(
        queue_starts.join(sources.filter("target > 0"), "queue"), "sources"
    )
    finish_times = skew_join(queued, active_sources, "queue").selectExpr(
        "key", "epoch", "draw", "load", "(through - start) / target AS finish"
    )
    stream = _with_cumulative_load(finish_times, ["finish", "draw", "key", "epoch"])

    selected = stream.filter(F.col("through") - F.col("load") / 2 <= budget).groupBy(
        "key"
    )
    offsets = F.sort_array(F.collect_list(F.col("through") - F.col("load"))).alias(
        "mix_offsets"
    )
    plan = skew_join(doc_sizes, sources, "queue").join(
        selected.agg(offsets), "key", "left"
    )
    offsets_or_empty = F.coalesce("mix_offsets", F.array()).alias("mix_offsets")
    return join_results(
        docs, key, plan.select("key", "size", "source_size", "target", offsets_or_empty)
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per occurrence in the mix, each with its ``mix_offset``.

    Each partition is sorted by offset, so files written from it interleave the sources.
    """
    exploded = plan.withColumn("mix_offset", F.explode("mix_offsets")).drop(
        "mix_offsets"
    )
    return exploded.sortWithinPartitions("mix_offset")
