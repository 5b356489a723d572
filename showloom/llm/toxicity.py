"""Toxicity scoring for deobfuscated text.

The terms of a text are its deobfuscated words and their stems. A noisy-OR model, fitted to labelled
documents by expectation maximisation, estimates the probability that each term makes a text toxic;
a term that only co-occurs with toxic terms is explained away. Logistic regression then calibrates
the combined evidence into a probability. Length is not a feature, so padding cannot dilute a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.llm.blocks import (
    Columns,
    buffers_to_binary,
    binary_to_buffers,
    iter_blocks,
    build_list_array,
    map_batches,
    with_computed_columns,
)
from showloom.llm.deobfuscation import (
    BYTE_TO_SYMBOL,
    fit_character_model,
    deobfuscate_block,
    deobfuscate_texts,
)
from showloom.llm.rows import column, sanitize_text
from showloom.llm.words import hash_strings, split_words
from showloom.sources.scratch import materialize

STEM_LENGTHS = (5, 7)
LETTERS_OR_SPACE = np.where(BYTE_TO_SYMBOL > 0, np.arange(256), ord(" ")).astype(
    np.uint8
)

# Smoothing: assume that every term also occurs in this many unobserved non-toxic documents.
CLEAN_PSEUDOCOUNT = 1.0
TOLERANCE = 1e-4


class Terms(NamedTuple):
    """The distinct (text, word) pairs in a block, and the term hashes of each word."""

    rows: np.ndarray  # text index of each pair
    codes: np.ndarray  # index into ``hashes`` of each pair
    hashes: (
        np.ndarray
    )  # word hash and stem hashes for each word in the block's vocabulary

    @classmethod
    def of(cls, deobfuscated: pa.Array) -> Terms:
        """Extract terms from texts, tokenizing them into lowercase runs of letters."""
        data, offsets = binary_to_buffers(pc.utf8_lower(deobfuscated))
        words = split_words(
            buffers_to_binary(LETTERS_OR_SPACE[data], offsets).cast(pa.large_string())
        )
        # Trim non-ASCII punctuation such as quotation marks and dashes.
        trimmed = pc.utf8_trim(
            words.vocabulary, "«»¡¿\xa0" + "".join(map(chr, range(0x2000, 0x2070)))
        )
        forms = [
            trimmed,
            *(pc.utf8_slice_codeunits(trimmed, 0, length) for length in STEM_LENGTHS),
        ]
        hashes = np.stack(
            [hash_strings(form) + np.uint64(n) for n, form in enumerate(forms)], axis=1
        )
        rows, codes = _distinct_pairs(words.rows, words.codes)
        return cls(rows, codes, hashes.view(np.int64))

    def found_in(self, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, lexicon index) matches, sorted by text."""
        term_ids = pc.index_in(self.hashes.ravel(), lexicon).fill_null(-1).to_numpy()
        term_ids = term_ids.reshape(self.hashes.shape)
        matches = np.flatnonzero((term_ids >= 0).any(axis=1)[self.codes])
        match_idx, form_idx = np.nonzero(term_ids[self.codes[matches]] >= 0)
        return _distinct_pairs(
            self.rows[matches][match_idx],
            term_ids[self.codes[matches][match_idx], form_idx],
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(first.astype(np.int64) << 32 | second)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def _compute_features(rows: np.ndarray, evidence: np.ndarray, texts: int) -> np.ndarray:
    """Return an intercept and each text's noisy-OR score with and without its strongest term."""
    total = np.bincount(rows, evidence, texts)
    strongest = np.zeros(texts)
    np.maximum.at(strongest, rows, evidence)
    return np.stack(
        [np.ones(texts), -np.expm1(-total), -np.expm1(strongest - total)], axis=1
    )


def _fit_noisy_or(
    rows: np.ndarray, term_ids: np.ndarray, toxic: np.ndarray, num_terms: int
) -> np.ndarray:
    """Fit each term's evidence, ``-log(1 - p)``, where ``p`` is its probability of causing toxicity.

    A term that explains less than one toxic example gets zero evidence. Such rare words overfit a
    single text, and their evidence would accumulate in any long document.
    """
    doc_counts = np.bincount(term_ids, minlength=num_terms) + CLEAN_PSEUDOCOUNT
    rows, term_ids = rows[toxic[rows]], term_ids[toxic[rows]]
    probs = np.bincount(term_ids, minlength=num_terms) / doc_counts / 2
    leak = 0.01
    while True:
        clean_probs = np.exp(np.bincount(rows, np.log1p(-probs)[term_ids], len(toxic)))
        toxic_probs = 1 - (1 - leak) * clean_probs
        new_probs = (
            probs * np.bincount(term_ids, 1 / toxic_probs[rows], num_terms) / doc_counts
        )
        leak = (np.sum(leak / toxic_probs[toxic]) + 0.5) / (len(toxic) + 1)
        if np.abs(new_probs - probs).max(initial=0) < TOLERANCE:
            return -np.log1p(-new_probs) * (new_probs * doc_counts >= 1)
        probs = new_probs


def _fit_logistic(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit logistic weights, L2-regularised towards a prior that follows the noisy-OR score."""
    prior = np.array([-4.0, 8.0, 0.0])
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    weights = prior
    while True:
        residuals = toxic - _sigmoid(features @ weights)
        step = inv_hessian_bound @ (features.T @ residuals - (weights - prior))
        weights = weights + step
        if np.abs(step).max() < TOLERANCE:
            return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + np.tanh(log_odds / 2) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, a lexicon of term hashes with their evidence, and logistic weights."""

    characters: np.ndarray
    lexicon: pa.Array
    evidence: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a block is toxic."""
        rows, term_ids = Terms.of(deobfuscate_block(texts, self.characters)).found_in(
            self.lexicon
        )
        features = _compute_features(rows, self.evidence[term_ids], len(texts))
        return _sigmoid((features * self.weights).sum(axis=1))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label (1 if ``score >= 0.5``).

    The full text is the only input. Null and empty texts score the same as texts without evidence.
    """

    def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
        for scores in map(model.scores, blocks):
            yield {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_computed_columns(
        docs, sanitize_text(text_col), score_blocks, "score double, predicted int"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in iter_blocks(batches, "restored"):
        terms = Terms.of(block["restored"])
        unique_terms = pc.unique(terms.hashes.ravel())
        rows, term_ids = terms.found_in(unique_terms)
        toxic = block["toxic"].to_numpy(zero_copy_only=False)[rows]
        yield {
            "term": unique_terms,
            "documents": np.bincount(term_ids),
            "toxic": np.bincount(term_ids[toxic], minlength=len(unique_terms)),
        }


def _select_candidate_terms(examples: DataFrame) -> pa.Array:
    """Return the terms that occur in at least two toxic examples and have a toxic rate >= 50%."""
    block_counts = map_batches(
        examples, _count_terms, "term long, documents int, toxic int"
    )
    counts = block_counts.groupBy("term").agg(
        *(F.sum(n).alias(n) for n in ("documents", "toxic"))
    )
    candidates = counts.filter("toxic >= 2 AND 2 * toxic >= documents").select("term")
    return candidates.toArrow()["term"].combine_chunks().sort()


def _sample_examples(examples: DataFrame, sample_size: int) -> DataFrame:
    """Return the examples with the lowest ``draw``. Sorts only that column, never the texts."""
    lowest_draws = examples.select("draw").orderBy("draw").limit(sample_size)
    return examples.filter(
        F.col("draw") <= F.lit(lowest_draws.agg(F.max("draw")).first()[0])
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on the labelled ones.

    ``labels`` has the id and a label of 0 or 1. The classifier is fitted on a pseudo-random sample
    of at most ``max_examples`` labelled texts, and considers every term in that sample. Null ids
    and labels are ignored. Identical texts are deduplicated into one example, which is toxic if at
    least half of their labels are. With no examples, the model predicts every text as non-toxic.
    """
    char_model = fit_character_model(docs, text_col)
    raw_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    mean_labels = raw_labels.dropna().groupBy("id").agg(F.avg("label").alias("label"))
    sampled_labels = mean_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    by_text = texts.join(F.broadcast(sampled_labels), "id").groupBy("text")
    examples = deobfuscate_texts(
        by_text.agg((F.avg("label") >= 0.5).alias("toxic")), char_model
    )
    hashed = materialize(
        examples.withColumn("draw", F.xxhash64("text")).drop("text"), "examples"
    )
    # One id can match several texts, so apply the limit again.
    examples = _sample_examples(hashed, max_examples)
    lexicon = _select_candidate_terms(examples)

    def match_terms(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
        for block in blocks:
            rows, term_ids = Terms.of(block).found_in(lexicon)
            yield {
                "entries": build_list_array(
                    term_ids, np.bincount(rows, minlength=len(block))
                )
            }

    encoded = with_computed_columns(
        examples, F.col("restored"), match_terms, "entries array<int>"
    )
    table = encoded.drop("restored").toArrow().sort_by("draw")
    rows = pc.list_parent_indices(table["entries"]).to_numpy()
    term_ids = pc.list_flatten(table["entries"]).to_numpy()
    toxic = table["toxic"].to_numpy()
    evidence = _fit_noisy_or(rows, term_ids, toxic, len(lexicon))
    weights = _fit_logistic(
        _compute_features(rows, evidence[term_ids], len(toxic)), toxic
    )
    return ToxicityModel(
        char_model, lexicon.filter(evidence > 0), evidence[evidence > 0], weights
    )
