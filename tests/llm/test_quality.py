"""Tests for line frequency rules and per-document quality metrics."""

from __future__ import annotations

import pytest

from showloom.llm.quality import (
    QualityThresholds,
    evaluate_quality,
    apply_quality_filter,
)
from showloom.llm.queries import quality_results
from tests.llm.corpus import (
    assert_passes_through,
    collect_by_doc_id,
    documents,
    replace_words,
    edge_case_documents,
    generate_text,
    read_rows,
    sql_rows,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows, assert_same_rows, force_partitions


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_metrics_match_reference_sql(spark, corpora, tables):
    results = quality_results(spark, corpora[tables]).collect()
    assert_same_rows(
        [row[:7] for row in results], sql_rows(corpora[tables], "quality_measures")
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_metrics_match_hand_computed_values(spark):
    quality_df = evaluate_quality(
        texts(spark, ["a b c d é\n\n\n<#> A\na b c d é", "x x x x x x", None])
    )
    expected = [
        (0, 12, 14, 3, 1, 10, True),
        (1, 6, 6, 0, 0, 6, True),
        (2, 0, 0, 0, 0, 0, True),
    ]
    assert_rows(quality_df.select("doc_id", *quality_df.columns[5:11]), expected)


def test_repeated_lines_are_removed_per_host(spark):
    footer = "Page {} of the Daily Tide"
    rows = [
        (n, f"{generate_text(n)}\n\n{footer.format(n)}", "en", "tide") for n in range(5)
    ]
    rows += [(5, f"  PAGE 7\tof the daily tide\r\n{generate_text(5)}", "en", "tide")]
    rows += [
        (n, f"{generate_text(n)}\n{footer.format(1)}", "en", None) for n in range(6, 11)
    ]
    rows += [(11, f"{footer.format(2)}\n{generate_text(11, 9)}", "en", "tide")]
    with force_partitions(spark):
        quality_df = evaluate_quality(documents(spark, rows).repartition(3))
        assert collect_by_doc_id(quality_df, "removed_lines") == [[2]] * 5 + [[0]] + [
            []
        ] * 5 + [[0]]
    assert collect_by_doc_id(quality_df, "depleted") == [False] * 11 + [True]
    expected_texts = (
        [f"{generate_text(n)}\n" for n in range(5)]
        + [generate_text(5)]
        + [row[1] for row in rows[6:11]]
    )
    assert collect_by_doc_id(apply_quality_filter(quality_df), "text") == expected_texts


def test_duplicates_count_once_and_passage_removal_ignores_max_line_share(spark):
    doc_texts = [generate_text(0)] * 30 + [
        f"{generate_text(n, 20)}\n{generate_text(1)}" for n in range(2, 10)
    ]
    doc_texts += [generate_text(n) for n in range(10, 30)]
    docs_df = texts(spark, doc_texts)
    assert (
        collect_by_doc_id(evaluate_quality(docs_df), "kept")
        == [True] * 30 + [False] * 8 + [True] * 20
    )
    lenient_df = evaluate_quality(docs_df, QualityThresholds(max_line_share=0.3))
    assert (
        collect_by_doc_id(lenient_df, "kept") == [True] * 30 + [False] * 8 + [True] * 20
    )


def test_removes_footer_and_keeps_one_near_duplicate_for_large_host(spark):
    # The footer and short lines are synthetic test data.
    footer = "All rights reserved"
    article = "\n".join(generate_text(n) for n in range(30_000, 30_005))
    doc_texts = [f"{generate_text(n)}\n{footer}" for n in range(50)]
    doc_texts += [
        f"{generate_text(n, 20)}\n{generate_text(40_000)}" for n in range(50, 56)
    ]
    doc_texts += [
        f"{replace_words(article, 7 * n, 7 * n + 1)}\n{footer}" for n in range(20)
    ]
    doc_texts += [f"{generate_text(n)}\nThank you" for n in range(76, 176)]
    doc_texts += [f"{generate_text(n)}\nHome" for n in range(176, 277)]
    doc_texts += [generate_text(n, 12) for n in range(277, 20_000)]
    quality_df = evaluate_quality(texts(spark, doc_texts)).select(
        "doc_id", "kept", "removed_lines"
    )
    results = [row[1:] for row in sorted(quality_df.collect())]
    assert results[:56] == [(True, [1])] * 50 + [(False, [1])] * 6
    assert results[56] == (True, [5]) and not any(
        is_kept for is_kept, _ in results[57:76]
    )
    assert (
        results[76:] == [(True, [])] * 100 + [(True, [1])] * 101 + [(True, [])] * 19_723
    )


def test_keeps_one_near_duplicate_per_host_even_when_quoted_elsewhere(spark):
    passage = generate_text(100, 200)
    suffix = generate_text(101)
    rows = [
        (n, f"{passage}\n{replace_words(suffix, n)}", "en", f"s{n % 2}")
        for n in range(20)
    ]
    rows += [
        (n, f"{passage}\n{generate_text(n, 300)}", "en", "s0") for n in range(20, 26)
    ]
    cleaned_df = apply_quality_filter(evaluate_quality(documents(spark, rows)))
    texts_without_quote = [generate_text(n, 300) for n in range(20, 26)]
    assert collect_by_doc_id(cleaned_df, "text") == [
        rows[0][1],
        rows[1][1],
        *texts_without_quote,
    ]


def test_line_removal_rarely_drops_high_quality_documents(spark, corpora):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(corpora["large"], "labels") if row["quality"]
    }
    results = quality_results(spark, corpora["large"]).collect()
    high_quality_rows = [row for row in results if row.doc_id in high_quality_ids]
    assert sum(row.n_removed_lines > 0 for row in high_quality_rows) > 0.1 * len(
        high_quality_rows
    )
    assert sum(
        not row.kept and not row.base_failed for row in high_quality_rows
    ) < 0.01 * len(high_quality_rows)


def test_extra_columns_pass_through(spark):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()), "kept", "n_words"
    )
    assert_passes_through(evaluate_quality(docs_df), len(edge_case_documents()))
