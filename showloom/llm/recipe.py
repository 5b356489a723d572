"""Production settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.llm.bpe import encode_texts
from showloom.llm.mixing import plan_mix, assign_cyclic_weights
from showloom.llm.rows import assign_fold
from showloom.llm.toxicity import fit_toxicity, score_toxicity

FOLDS = 5
TOXICITY_TEST_FOLD = 0
SCORING_TEST_FOLD = 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
SHARDS = 8
TOKENIZER = "word_bpe_49k.json"


def is_toxicity_holdout() -> Column:
    """Return whether a document's toxicity label is held out for testing."""
    return assign_fold("doc_id", FOLDS).eqNullSafe(TOXICITY_TEST_FOLD)


def with_toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add toxicity scores from a model trained without the held-out labels."""
    return score_toxicity(
        docs, fit_toxicity(docs, labels.filter(~is_toxicity_holdout()))
    )


def with_mix_plan(docs: DataFrame) -> DataFrame:
    """Add each document's offsets in a data mix 1.5 times the size of the corpus."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return plan_mix(docs, weights, budget_share=MIX_SHARE, max_epochs=MIX_EPOCHS)


def with_token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add token ids, the token count, and SHA-256 digests of the ids and the decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    serialized_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(serialized_ids, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encode_texts(docs, tokenizer_path, round_trip=True).withColumns(digests)
