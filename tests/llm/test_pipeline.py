"""Tests that each corpus pipeline stage applies its changes and retains clean documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import PIPELINE_STAGES, run
from showloom.sources.scratch import materialize
from tests.llm.corpus import (
    assert_passes_through,
    documents,
    replace_words,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)


def _run_each_stage(spark, docs_df, corpus_dir) -> dict:
    results = {}
    for name, stage in PIPELINE_STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, corpus_dir), name)
    return results


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # The insults are synthetic test data.
    toxic = [f"{generate_text(n)} you stupid worthless idiot" for n in range(100, 130)]
    clean = [f"{generate_text(n, 100)}\nAll rights reserved" for n in range(60)]
    low_quality = ["too short", "buy it now or never " * 20, None]
    duplicates = [
        clean[0],
        replace_words(clean[1], 50),
        clean[2].upper().replace("É", "é"),
    ]
    rows = [
        (n, text, "en", f"s{n % 2}", 0)
        for n, text in enumerate(clean + low_quality + duplicates + toxic)
    ]
    labels = [(n, 1, int(n >= 66)) for n in range(90)]
    corpus_dir = write_corpus(spark, tmp_path, labels=labels)
    results = _run_each_stage(spark, documents(spark, rows).coalesce(2), corpus_dir)
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in results.items()
    }

    assert sorted(id_counts["toxicity"].elements()) == list(range(66))
    assert sorted(id_counts["quality_rules"].elements()) == [*range(60), 63, 64, 65]
    deduplicated = sorted(
        results["near_dedup"].select("doc_id", "text", "n_chars").collect()
    )
    assert deduplicated == [
        (n, generate_text(n, 100), len(generate_text(n, 100))) for n in range(60)
    ]
    assert (
        id_counts["source_mix"] == id_counts["bpe"] == {n: 2 - n % 2 for n in range(60)}
    )
    assert results["bpe"].filter(F.col("n_tokens") != F.size("token_ids")).isEmpty()


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, corpora):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()).coalesce(2), "kept", "score"
    )
    *intermediate_dfs, encoded_df = _run_each_stage(
        spark, docs_df, corpora["odd"]
    ).values()
    for stage_df in intermediate_dfs:
        assert stage_df.dtypes == docs_df.dtypes
        assert_passes_through(stage_df, stage_df.count())
        assert set(stage_df.select("kept", "score").collect()) == {("kept", "score")}
    assert (
        intermediate_dfs[2].count()
        == intermediate_dfs[2].select("text").distinct().count()
    )
    assert encoded_df.count() == intermediate_dfs[-1].count() > 0


@pytest.mark.parametrize(("tables", "any_rows"), [("small", True), ("empty", False)])
def test_pipeline_runs_end_to_end(spark, corpora, tables, any_rows):
    assert run(spark, corpora[tables]).filter("n_tokens > 0").isEmpty() != any_rows
