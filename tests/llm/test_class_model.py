"""Tests for exchange clustering and the class n-gram model, using brute force and held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from showloom.llm.class_model import SMOOTHING_STRENGTH, score_documents
from showloom.llm.queries import class_model_scores
from showloom.llm.word_classes import (
    END,
    FIXED,
    RARE,
    ClusteringConfig,
    count_class_bigrams,
    run_exchange_clustering,
    learn_lexicon,
)
from showloom.session import changed_settings
from tests.llm.corpus import (
    assert_passes_through,
    collect_by_doc_id,
    documents,
    edge_case_documents,
    sql_rows,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows, assert_same_rows, group_by_key, force_partitions

THREE_CLASSES = ClusteringConfig(classes=3, anchors=15)


def _generate_sentences(count: int) -> list[str]:
    """Generate sentences with a repeating article-noun-verb pattern."""
    rng = random.Random(count)
    weights = [1 / rank for rank in range(1, 13)]
    return [
        " ".join(
            f"{pos_tag}{rng.choices(range(12), weights)[0]}" for pos_tag in "anv" * 4
        )
        for _ in range(count)
    ]


def test_exchange_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(1).zipf(1.5, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(assignments: np.ndarray) -> float:
        class_bigrams = count_class_bigrams(bigrams, assignments, 5)
        totals = class_bigrams.sum(axis=1)
        observed = class_bigrams > 0
        return np.sum(
            class_bigrams[observed]
            * np.log(class_bigrams[observed] / np.outer(totals, totals)[observed])
        )

    assignments = run_exchange_clustering(bigrams, 5)
    for word in range(FIXED, 14):
        for target_class in range(FIXED, 5):
            candidate = np.where(np.arange(14) == word, target_class, assignments)
            assert log_likelihood(candidate) <= log_likelihood(assignments) + 1e-6


def test_anchors_and_less_frequent_words_cluster_by_part_of_speech(spark):
    doc_texts = [*_generate_sentences(300), "once"]
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with force_partitions(spark, 3), changed_settings(spark, small_batch_conf):
        lexicon = learn_lexicon(
            texts(spark, doc_texts).select("text"), THREE_CLASSES
        ).collect()
    assert_same_rows(
        [row[:2] for row in lexicon], Counter(" ".join(doc_texts).split()).items()
    )
    classes = group_by_key((row.word_class, row.word[0]) for row in lexicon)
    assert classes.pop(RARE) == {"o"}
    assert sorted(map(sorted, classes.values())) == [["a"], ["n"], ["v"]]


def _brute_force_score(lexicon: list, train_texts: list[str], text: str) -> float:
    counts = {row.word: row["count"] for row in lexicon} | {"": len(train_texts)}
    classes = {row.word: row.word_class for row in lexicon} | {"": END}

    def extract_trigrams(text: str) -> list[tuple]:
        class_ids = [
            END,
            END,
            *(classes.get(word, RARE) for word in [*text.split(), ""]),
        ]
        return list(zip(class_ids, class_ids[1:], class_ids[2:]))

    train_trigrams = [
        trigram for example in train_texts for trigram in extract_trigrams(example)
    ]
    score = 0.0
    for word, trigram in zip([*text.split(), ""], extract_trigrams(text)):
        prob = 1 / THREE_CLASSES.alphabet
        for start in (2, 1, 0):
            context_matches = [
                other for other in train_trigrams if other[start:2] == trigram[start:2]
            ]
            ngram_count = sum(other[2] == trigram[2] for other in context_matches)
            prob = (ngram_count + SMOOTHING_STRENGTH * prob) / (
                len(context_matches) + SMOOTHING_STRENGTH
            )
        class_total = sum(
            count + 0.5
            for vocab_word, count in counts.items()
            if classes[vocab_word] == trigram[2]
        )
        score += math.log10(
            prob
            * (counts.get(word, 0) + 0.5)
            / (class_total + 0.5 * (trigram[2] == RARE))
        )
    return score


@pytest.mark.parametrize("lookup_bytes", [0, 200, 1 << 20])
def test_scores_match_brute_force_for_any_lookup_size(spark, lookup_bytes):
    train_texts = _generate_sentences(40)
    test_texts = ["a0 n1 v0 a1 n0 v2", "v2 n0 a1 v0 n1 a0", "a0 unseen v0", ""]
    lexicon = learn_lexicon(
        texts(spark, train_texts).select("text"), THREE_CLASSES
    ).collect()
    docs_df = texts(spark, train_texts + test_texts).coalesce(2)
    is_training = F.col("doc_id") < len(train_texts)
    scores = collect_by_doc_id(
        score_documents(docs_df, is_training, THREE_CLASSES, lookup_bytes=lookup_bytes),
        "score",
    )
    assert scores == pytest.approx(
        [_brute_force_score(lexicon, train_texts, t) for t in train_texts + test_texts]
    )
    assert scores[-4] > scores[-3] + 2


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_unigram_metrics_match_reference_sql(spark, corpora, tables):
    scored_rows = class_model_scores(spark, corpora[tables]).collect()
    expected = sorted(sql_rows(corpora[tables], "unigram_scores"), key=itemgetter(5))
    assert_same_rows(
        sorted((row[:6] for row in scored_rows), key=itemgetter(5)), expected
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_class_model_outperforms_unigram_on_held_out_texts(spark, corpora):
    held_out = class_model_scores(spark, corpora["medium"]).filter("held_out").collect()
    log_likelihood_gain = sum(row.score - row.base_score for row in held_out)
    assert 10 ** (log_likelihood_gain / sum(row.n_tokens for row in held_out)) > 1.5


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scored_df = score_documents(texts(spark, ["a b", None]), F.lit(False))
    metrics_df = scored_df.select("n_tokens", "n_known", "train_tokens", "base_score")
    assert_rows(metrics_df, [(3, 0, 0, 0.0), (1, 0, 0, 0.0)])


def test_extra_columns_pass_through(spark):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()).coalesce(2), "score", "n_tokens"
    )
    assert_passes_through(score_documents(docs_df), len(edge_case_documents()))
