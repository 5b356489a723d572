"""Tests for deobfuscation and held-out toxicity scoring. The insults are synthetic test data."""

from __future__ import annotations

import random
from itertools import product
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showloom.llm import recipe
from showloom.llm.deobfuscation import (
    ALPHABET,
    DROPPED,
    ORDER,
    BYTE_TO_SYMBOL,
    Lattice,
    deobfuscate_block,
)
from showloom.llm.ngrams import ngram_cells
from showloom.llm.queries import toxicity_scores
from showloom.llm.tables import TABLE_SCHEMAS, read_table
from showloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_passes_through,
    collect_by_doc_id,
    documents,
    edge_case_documents,
    generate_text,
    read_rows,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows, frame

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    comments = ["you are a " + " ".join(rng.sample(INSULTS, 2)) for _ in range(60)]
    comments += ["you are a friend, and it is good to see you"] * 240
    docs_df = texts(
        spark,
        [f"{generate_text(n, 30)} {comment}" for n, comment in enumerate(comments)],
    )
    labels_df = frame(
        spark, TABLE_SCHEMAS["labels"], [(n, 1, int(n < 60)) for n in range(300)]
    )
    return fit_toxicity(docs_df.coalesce(2), labels_df)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("you 1d10t!", "you idiot!"),
        ("$tup!d l0$3r.", "stupid loser."),
        ("w0rth1e$$", "worthless"),
        ("you i d i o t, go", "you idiot, go"),
        ("you are a s t u p i d fool", "you are a stupid fool"),
        ("L.O.S.E.R and i-d-1-0-t", "LOSER and idiot"),
        ("stu.pid", "stupid"),
        ("stuuuuupid fooooool worthlessss", "stupid fool worthless"),
        ("stuupid iddiot, good fool, stuupid", "stupid idiot, good fool, stupid"),
        ("you s. t. u. p. i. d fool", "you stupid fool"),
        ("you  i  d  i  o  t,  go", "you  idiot,  go"),
        ((" " * 40).join("l0ser"), "loser"),
    ],
)
def test_restores_obfuscated_text(model, disguised, plain):
    restored = deobfuscate_block(pa.array([disguised, "", disguised]), model.characters)
    assert restored.to_pylist() == [plain, "", plain]


def test_restores_long_fully_obfuscated_text_without_truncation(model):
    restored = deobfuscate_block(
        pa.array(["l0$3r " * 10_000, "a1" * 5000]), model.characters
    ).to_pylist()
    assert restored[0] == "loser " * 10_000 and len(restored[1]) == 10_000


def test_plain_text_is_unchanged(model):
    plain = [
        generate_text(1),
        "It is 1,500 $ in 2024!! See you.\n\tGood",
        "é 日本語 😀",
        "",
        " ",
    ]
    plain += ["you-and-you"]
    assert deobfuscate_block(pa.array(plain), model.characters).to_pylist() == plain


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(2)
    for word in (
        "s" + "".join(rng.choices("10$|.ooost", k=6)) + "1d" for _ in range(60)
    ):
        lattice = Lattice.of(pa.array([word]))
        positions, _ = lattice.doubtful_bytes()
        arcs_by_position = [[(byte, 0.0)] for byte in word.encode()]
        for position, candidates, costs in zip(positions, *lattice.arcs(positions)):
            arcs_by_position[position - 1] = [
                arc for arc in zip(candidates, costs) if np.isfinite(arc[1])
            ]
        min_costs = {}
        for path in product(*arcs_by_position):
            path_bytes = bytes(byte for byte, _ in path if byte != DROPPED)
            ngram_indices = ngram_cells(
                BYTE_TO_SYMBOL[list(path_bytes + b" ")], ALPHABET, ORDER
            )
            path_cost = (
                sum(cost for _, cost in path) + model.characters[ngram_indices].sum()
            )
            min_costs[path_bytes.decode()] = min(
                path_cost, min_costs.get(path_bytes.decode(), np.inf)
            )
        restored = deobfuscate_block(pa.array([word]), model.characters)[0].as_py()
        assert min_costs[restored] == pytest.approx(min(min_costs.values()), abs=1e-3)


def test_obfuscated_insults_score_like_plain_text_and_are_detected_in_long_texts(
    spark, model
):
    toxic_texts = [
        "you stupid loser",
        "you $tuuup1d l o s e r",
        f"{generate_text(7, 5000)} 1d10t f00l",
    ]
    scored_df = score_toxicity(
        texts(spark, [*toxic_texts, generate_text(999), "", None]), model
    )
    scores = collect_by_doc_id(scored_df, "score")
    assert scores[0] == scores[1] and scores[4] == scores[5]
    assert collect_by_doc_id(scored_df, "predicted") == [1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize(("max_examples", "learns"), [(2, False), (80, True)])
def test_max_examples_is_enforced_with_duplicate_doc_ids(spark, max_examples, learns):
    rows = [
        (n % 2, f"{generate_text(n, 5)} {'idiot' if n % 2 else 'friend'}")
        for n in range(80)
    ]
    labels_df = frame(spark, TABLE_SCHEMAS["labels"], [(0, 1, 0), (1, 1, 1)])
    fitted_model = fit_toxicity(
        documents(spark, rows).coalesce(2), labels_df, max_examples=max_examples
    )
    assert (len(fitted_model.lexicon) > 0) == learns


def test_held_out_recall_and_false_positive_rate(spark, corpora):
    scored_df = toxicity_scores(spark, corpora["large"]).filter("held_out")
    rows = scored_df.join(
        read_table(spark, corpora["large"], "labels"), "doc_id"
    ).collect()
    assert mean(row.predicted for row in rows if not row.toxic) < 0.01
    assert mean(row.predicted for row in rows if row.toxic and row.quality) > 0.9
    # Some low-quality documents are labelled toxic but no longer contain any toxic words.
    assert mean(row.predicted for row in rows if row.toxic) > 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, corpora):
    docs_df, labels_df = (
        read_table(spark, corpora["small"], name) for name in ("documents", "labels")
    )
    flipped_label = F.when(recipe.is_toxicity_holdout(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    expected = (
        recipe.with_toxicity_scores(docs_df, labels_df)
        .select("doc_id", "score")
        .collect()
    )
    rescored_df = recipe.with_toxicity_scores(
        docs_df.repartition(3), labels_df.withColumn("toxic", flipped_label)
    )
    assert_rows(rescored_df.select("doc_id", "score"), expected)


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_all_rows_are_predicted_non_toxic_without_toxic_examples(
    spark, corpora, tables
):
    scored_rows = toxicity_scores(spark, corpora[tables]).collect()
    assert len(scored_rows) == len(read_rows(corpora[tables], "documents"))
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored_rows)


def test_extra_columns_pass_through(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()), "score", "restored"
    )
    assert_passes_through(score_toxicity(docs_df, model), len(edge_case_documents()))
