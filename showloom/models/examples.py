"""Preparation of titles as model examples: train/test splits and token features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.sources.scratch import materialize_with_count

# Labelled titles from this release year on are held out, so test data is newer than training data.
FIRST_TEST_YEAR = 2021


def is_training() -> Column:
    """Check whether an example is in the training split."""
    return F.col("split_name") == "train"


def split_examples(
    titles: DataFrame, label: Column, tokens: Column
) -> tuple[DataFrame, int]:
    """Assign titles to splits and return the materialized examples and the training set size.

    An example has a ``show_id``, a ``label``, an array of ``tokens`` and a ``split_name``, which is
    ``unlabelled``, ``test`` or ``train``.
    """
    split_name = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("release_year") >= FIRST_TEST_YEAR, "test")
        .otherwise("train")
    )
    examples = titles.withColumn("label", label).select(
        "show_id", "label", split_name.alias("split_name"), tokens.alias("tokens")
    )
    return materialize_with_count(examples, "examples", is_training())


def tag_tokens(**arrays: Column) -> Column:
    """Concatenate token arrays, prefixing each token with its source name and dropping nulls."""

    def add_prefix(source: str, values: Column) -> Column:
        prefixed = F.transform(
            values, lambda value: F.concat(F.lit(f"{source}:"), value)
        )
        return F.coalesce(F.array_compact(prefixed), F.array())

    return F.concat(*(add_prefix(*item) for item in arrays.items()))
