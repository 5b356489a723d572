"""Naive Bayes over any number of tokens and labels.

The model is a table with one row per token, whose *entries* are its per-label counts. A common
token has an entry for nearly every label, so joining it to the titles would produce a row per
title, token and label. The most frequent tokens are therefore broadcast, and only the rest are
joined. Both sets of entries are summed in the title's partition, so the split changes no score.

Even a rare token occurs with more labels as the catalogue grows, and its entries are shuffled to
every title that contains it. To keep the shuffle small, each entry is packed into one integer,
``count * number of labels + label``, and converted to a weight only at scoring time. A title's
common tokens are shuffled as indices into the broadcast vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.models.examples import is_training
from showloom.operators.frames import deduplicate_with_counts
from showloom.operators.joins import skew_join
from showloom.session import shuffle_partitions
from showloom.sources.scratch import materialize

# Jelinek-Mercer smoothing weight of the background token distribution across all labels.
BACKGROUND_SHARE = 0.05

# Log probabilities are integer multiples of this unit, so that sums are order-independent.
LOG_UNIT = 1e-6

# Maximum number of entries to broadcast. Tokens that do not fit are joined instead.
BROADCAST_ENTRIES = 500_000

# Approximate number of entries and scores that a task holds in memory at once.
NUMBERS_PER_BLOCK = 250_000


def _train(training: DataFrame) -> tuple[pa.Table, DataFrame]:
    """Compute each label's ``prior`` and ``label_uses``, and each token's ``entries``.

    Labels are indexed in name order, which is also the tie-breaking order.
    """
    prior = F.round(F.log(F.count("*")) / LOG_UNIT).cast("long")
    label_stats = training.groupBy("name").agg(
        prior.alias("prior"), F.sum(F.size("tokens")).alias("label_uses")
    )
    labels = label_stats.toArrow().sort_by("name")
    label_ids = pa.table({"name": labels["name"], "label": np.arange(len(labels))})
    indexed = training.join(
        F.broadcast(training.sparkSession.createDataFrame(label_ids)), "name"
    )
    counts = deduplicate_with_counts(
        indexed.select("label", F.explode("tokens").alias("token")), "uses"
    )
    # Sort the entries so that the arrays of different tokens look alike and compress well.
    entries = F.sort_array(F.collect_list(F.col("uses") * len(labels) + F.col("label")))
    model = counts.groupBy("token").agg(
        F.sum("uses").alias("token_uses"), entries.alias("entries")
    )
    return labels, materialize(model, "model")


def _is_common(model: DataFrame) -> Column:
    """Build a predicate for the most frequent tokens whose entries together fit the broadcast."""
    histogram = model.groupBy("token_uses").agg(F.sum(F.size("entries"))).collect()
    budget = BROADCAST_ENTRIES
    for frequency, entry_count in sorted(histogram, reverse=True):
        budget -= entry_count
        if budget < 0:
            return F.col("token_uses") > frequency
    return F.lit(True)


def _with_common_token_indices(
    examples: DataFrame, kept: list[str], vocabulary: pa.Array
) -> DataFrame:
    """Select the ``kept`` columns and add ``common``, the indices of in-vocabulary tokens."""
    broadcast_vocabulary = examples.sparkSession.sparkContext.broadcast(vocabulary)

    def index_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indices = pc.index_in(batch["tokens"].flatten(), broadcast_vocabulary.value)
            rows = (
                pc.list_parent_indices(batch["tokens"])
                .filter(indices.is_valid())
                .to_numpy()
            )
            offsets = pa.array(
                np.searchsorted(rows, np.arange(len(batch) + 1)), pa.int32()
            )
            common = pa.ListArray.from_arrays(offsets, indices.drop_null())
            yield batch.select(kept).append_column("common", common)

    schema = examples.select(
        *kept, F.lit(None).cast("array<int>").alias("common")
    ).schema
    return examples.select(*kept, "tokens").mapInArrow(index_tokens, schema)


def _lookup_rare_entries(
    examples: DataFrame, common: DataFrame, rare: DataFrame
) -> DataFrame:
    """Return one row of ``show_id`` and ``entries`` per example and rare token."""
    tokens = examples.select("show_id", F.explode("tokens").alias("token"))
    tokens = tokens.join(F.broadcast(common.select("token")), "token", "left_anti")
    return skew_join(tokens, rare, "token").select("show_id", "entries")


def _with_rare_entries(titles: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``rare``, a list of entries for each of a title's rare tokens; null if it has none."""
    num_partitions = shuffle_partitions(titles.sparkSession)
    # Entries are partitioned by token, so aggregating before the shuffle would only sort twice.
    by_title = entries.repartition(num_partitions, "show_id").groupBy("show_id")
    rare_entries = by_title.agg(F.collect_list("entries").alias("rare"))
    return titles.repartition(num_partitions, "show_id").join(
        rare_entries, "show_id", "left"
    )


def _build_scorer(
    spark: SparkSession,
    labels: pa.Table,
    common_entries: pa.ListArray,
    kept: list[str],
    top_k: int,
) -> Callable:
    """Build a ``mapInArrow`` function that scores batches with ``common`` and ``rare`` columns.

    It outputs the ``kept`` columns and the ``top_k`` labels. The functions are nested so that they
    are pickled by value and executors do not need this package installed.
    """

    def decode_entries(
        packed: pa.ListArray, label_totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label index and log weight of every entry in the per-token lists."""
        counts, label_ids = np.divmod(packed.flatten().to_numpy(), len(label_totals))
        token_ids = pc.list_parent_indices(packed).to_numpy()
        lift = (
            counts
            / label_totals[label_ids]
            * label_totals.sum()
            / np.bincount(token_ids, counts)[token_ids]
        )
        weights = np.log(1 + lift * (1 / BACKGROUND_SHARE - 1))
        return label_ids, np.floor(weights / LOG_UNIT + 0.5).astype(np.int64)

    decoded = decode_entries(common_entries, labels["label_uses"].to_numpy())
    broadcast_model = spark.sparkContext.broadcast(
        (labels, common_entries.offsets.to_numpy(), *decoded)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_stats, offsets, common_labels, common_weights = broadcast_model.value
        names = label_stats["name"].combine_chunks()
        priors = label_stats["prior"].to_numpy()
        label_totals = label_stats["label_uses"].to_numpy()
        for batch in filter(len, batches):
            rare_entries = batch["rare"].flatten()
            rare_labels, rare_weights = decode_entries(rare_entries, label_totals)
            parent_rows = pc.list_parent_indices(batch["rare"])
            rare_rows = parent_rows.take(
                pc.list_parent_indices(rare_entries)
            ).to_numpy()

            tokens = batch["common"].flatten().to_numpy()
            rows = pc.list_parent_indices(batch["common"]).to_numpy()
            ends = offsets[tokens + 1]
            sizes = offsets[tokens + 1] - offsets[tokens]

            cumulative_size = np.cumsum(
                np.bincount(rows, sizes, len(batch)) + len(names)
            )
            starts = np.unique(cumulative_size // NUMBERS_PER_BLOCK, return_index=True)[
                1
            ]
            top_ids = np.empty((len(batch), min(top_k, len(names))), np.int64)
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                scores = np.tile(priors, stop - start)
                block = slice(*np.searchsorted(rows, [start, stop]))
                entry_ids = np.repeat(
                    ends[block] - np.cumsum(sizes[block]), sizes[block]
                )
                entry_ids += np.arange(len(entry_ids))
                score_indices = np.repeat(
                    (rows[block] - start) * len(names), sizes[block]
                )
                np.add.at(
                    scores,
                    score_indices + common_labels[entry_ids],
                    common_weights[entry_ids],
                )
                block = slice(*np.searchsorted(rare_rows, [start, stop]))
                score_indices = (rare_rows[block] - start) * len(names) + rare_labels[
                    block
                ]
                np.add.at(scores, score_indices, rare_weights[block])
                ranking = np.argsort(-scores.reshape(-1, len(names)), kind="stable")
                top_ids[start:stop] = ranking[:, :top_k]

            output_offsets = pa.array(
                np.arange(len(batch) + 1) * top_ids.shape[1], pa.int32()
            )
            top_labels = pa.ListArray.from_arrays(
                output_offsets, names.take(top_ids.ravel())
            )
            yield batch.select(kept).append_column("likeliest", top_labels)

    return score_batches


def predict_top_labels(
    examples: DataFrame,
    training_size: int,
    labels: Column,
    top_k: int,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Replace ``tokens`` with ``likeliest``, the ``top_k`` predicted labels.

    ``labels`` holds each example's true labels. The columns in ``drop`` are removed before the
    shuffle. With Jelinek-Mercer smoothing, a label that shares no token with a title scores its
    prior.
    """
    kept = examples.drop("tokens", *drop).columns
    unscored = examples.select(
        *kept, F.array().cast("array<string>").alias("likeliest")
    )
    if not training_size:
        return unscored
    training = examples.filter(is_training()).select(
        F.explode(labels).alias("name"), "tokens"
    )
    label_stats, model = _train(training)
    is_common = _is_common(model)
    common = model.filter(is_common)
    rare = model.filter(~is_common)
    common_table = common.select("token", "entries").toArrow()
    vocabulary, entries = (column.combine_chunks() for column in common_table.columns)

    examples = examples.dropna(subset="show_id")
    indexed = _with_common_token_indices(examples, kept, vocabulary)
    titles = _with_rare_entries(indexed, _lookup_rare_entries(examples, common, rare))
    scorer = _build_scorer(examples.sparkSession, label_stats, entries, kept, top_k)
    return titles.mapInArrow(scorer, unscored.schema)
