"""Tests for spot signature extraction and matching against a pure Python reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from showloom.llm.queries import fingerprint_classes
from showloom.llm.spot_signatures import STOP_WORDS, SpotSigs, jaccard_similarity
from tests.llm.corpus import (
    assert_passes_through,
    collect_by_doc_id,
    documents,
    replace_words,
    edge_case_documents,
    generate_text,
    read_rows,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows, connected_components, frame, physical_plan


def _signatures(text: str | None) -> set:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    def build_chain(start: int) -> list[str]:
        return [word for word in words[start:] if word not in STOP_WORDS][1:6:2]

    anchors = [n for n, word in enumerate(words) if word in STOP_WORDS] or range(
        len(words)
    )
    leading_signature = (
        *[word for word in words if word not in STOP_WORDS][:1],
        *build_chain(0),
    )
    return (
        {leading_signature, *((words[n], *build_chain(n + 1)) for n in anchors)}
        if words
        else {text or ""}
    )


def _jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def _classes(doc_texts: list[str | None], threshold: float) -> list[int]:
    signature_sets = [_signatures(text) for text in doc_texts]

    def find_neighbors(n: int) -> list[int]:
        return [
            m
            for m, other in enumerate(signature_sets)
            if _jaccard(signature_sets[n], other) >= threshold
        ]

    class_ids = {
        n: min(group)
        for group in connected_components(range(len(signature_sets)), find_neighbors)
        for n in group
    }
    return [class_ids[n] for n in range(len(signature_sets))]


def test_chains_skip_stop_words_and_truncate_at_end_of_text(spark):
    spot_sigs = SpotSigs(spot_distance=1, chain_length=2)
    chains = ["ships ships sail", "to old port", "the old port", "of tarn"]
    expected = F.sort_array(
        F.array(*(F.xxhash64(*map(F.lit, chain.split())) for chain in chains))
    )
    actual = spot_sigs.signatures(F.lit("Ships sail to the old port of TARN!"))
    assert spark.range(1).select(actual == expected).first()[0]


def test_jaccard_similarity_and_pruned_matches_agree_with_brute_force(spark):
    base_text = generate_text(0, 150)
    doc_texts = [
        base_text,
        replace_words(base_text, 9),
        f"HOME | NEWS | LOGIN\n{base_text}",
        base_text[:500],
        generate_text(1),
        None,
        "",
    ]
    doc_texts += [
        "?!",
        "the of the",
        "uno dos tres cuatro cinco seis",
        "uno dos tres cuatro cinco",
    ]
    pairs = list(combinations(doc_texts, 2))
    left, right = (SpotSigs().signatures(F.col(name)) for name in "ab")
    result_df = (
        frame(spark, "a string, b string", pairs)
        .repartition(2)
        .select(
            "a", "b", jaccard_similarity(left, right), SpotSigs().matches(left, right)
        )
    )
    similarities = [_jaccard(_signatures(a), _signatures(b)) for a, b in pairs]
    assert_rows(
        result_df,
        [(*pair, value, value >= 0.8) for pair, value in zip(pairs, similarities)],
    )
    assert not regex.search("Python|Pandas|Arrow", physical_plan(result_df))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_classes_match_brute_force(spark, threshold):
    rng = random.Random(4)
    base_texts = [generate_text(seed, 30 + 25 * seed) for seed in range(5)]
    doc_texts = [
        replace_words(base_text, *rng.sample(range(60), rng.randrange(6)))[
            : rng.randrange(150, 900)
        ]
        for base_text in base_texts * 14
    ] + [None, ""]
    result_df = SpotSigs(threshold=threshold).classes(
        texts(spark, doc_texts).coalesce(2)
    )
    assert collect_by_doc_id(result_df, "class_id") == _classes(doc_texts, threshold)


@pytest.mark.parametrize(("own_words", "classes"), [(6, 1), (24, 300)])
def test_large_group_avoids_all_pairs_comparison_above_and_below_threshold(
    spark, monkeypatch, own_words, classes
):
    pair_counts = []
    original_confirmed = SpotSigs._confirmed

    def confirmed_spy(spot_sigs, pairs, sets):
        pair_counts.append(pairs.select("a", "b").distinct().count())
        return original_confirmed(spot_sigs, pairs, sets)

    monkeypatch.setattr(SpotSigs, "_confirmed", confirmed_spy)
    doc_texts = [
        f"{generate_text(0, 180)} {generate_text(n, own_words)}" for n in range(1, 301)
    ]
    class_ids = collect_by_doc_id(
        SpotSigs().classes(texts(spark, doc_texts).coalesce(2)), "class_id"
    )
    assert class_ids == _classes(doc_texts, 0.8) and len(set(class_ids)) == classes
    assert sum(pair_counts) < 3 * len(doc_texts)


def test_corpus_classes_match_brute_force(spark, corpora):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(corpora["small"], "documents")
    )
    expected = [
        docs[first_index][0]
        for first_index in _classes([text for _, text in docs], 0.8)
    ]
    assert (
        collect_by_doc_id(fingerprint_classes(spark, corpora["small"]), "class_id")
        == expected
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_extra_columns_pass_through(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows), "fingerprint", "class_id")
    assert_passes_through(SpotSigs().classes(docs_df), len(rows))
