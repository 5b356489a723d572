"""Tests for profiling, quarantining, repairing and versioning staged documents."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from showloom import TableFolder
from showloom.staging import mending, profiling, titles, versions
from tests.support import assert_rows, make_document, frame, force_partitions


def test_preview_reports_schema_and_orders_by_id(spark):
    reports = []
    raw_df = frame(
        spark, "raw_titles", [make_document(raw_id) for raw_id in (9, -1, 4)]
    )
    preview_df = profiling.preview(raw_df, rows=2, report=reports.append)
    assert [row.raw_id for row in preview_df.collect()] == [-1, 4]
    assert "release_year: integer" in reports[0]


def test_quarantine_split_preserves_all_documents(spark, store, folders):
    raw_df = TableFolder(spark, folders["odd"])["raw_titles"]
    saved = titles.quarantine_incomplete(raw_df, store)
    combined_df = saved["complete_titles"].union(
        saved["quarantine"].select(raw_df.columns)
    )
    assert_rows(combined_df, raw_df.collect())


def test_current_titles_selects_latest_complete_version(spark):
    rows = [
        make_document(
            1, show_id="s1", title="Newest by time", exported_at=datetime(2022, 5, 1)
        ),
        make_document(2, show_id=" s1", title="Highest id"),
        make_document(3, show_id="s1", title=None, exported_at=datetime(2022, 9, 1)),
    ]
    current_df = titles.current_titles(frame(spark, "raw_titles", rows))
    assert_rows(current_df.select("show_id", "title"), [("s1", "Newest by time")])


def test_repair_normalizes_titles_for_cleaning_and_is_idempotent(spark):
    rows = [
        make_document(
            1, show_type="tv show", date_added="2019-03-04", duration="2 Seasons"
        ),
        make_document(2, date_added="Mar 4, 2019 (est.)", duration="92.5 min"),
        make_document(3, date_added="4 March 2019", duration="95min"),
        make_document(4, date_added="03/04/2019"),
    ]
    repaired_df = mending.repair_documents(frame(spark, "raw_titles", rows))
    day = date(2019, 3, 4)
    assert_rows(
        titles.clean_titles(repaired_df).select("show_type", "date_added", "duration"),
        [
            ("TV Show", day, "2 Seasons"),
            ("Movie", day, "93 min"),
            ("Movie", day, "95 min"),
        ],
    )
    assert mending.preview_repairs(repaired_df).isEmpty()


def test_repair_recovers_titles_with_duration_in_rating_column(spark):
    rows = [
        make_document(1, rating="74 min", duration=None),
        make_document(2, rating="2 Seasons"),
    ]
    cleaned_df = titles.clean_titles(
        mending.repair_documents(frame(spark, "raw_titles", rows))
    )
    expected = [("Unrated", "74 min"), ("Unrated", "95 min")]
    assert_rows(cleaned_df.select("rating", "duration"), expected)


def test_repair_preserves_document_completeness(spark, folders):
    for dataset in ("odd", "medium"):
        complete_df = TableFolder(spark, folders[dataset])["raw_titles"].filter(
            titles.is_complete()
        )
        assert (
            mending.repair_documents(complete_df)
            .filter(~titles.is_complete())
            .isEmpty()
        )


def test_version_history_handles_hot_key_split_across_partitions(spark):
    def export_time(raw_id):
        return datetime(2022, 1, 1) + timedelta(hours=raw_id // 2)

    ratings = ["ALL"] * 70 + ["12+"] * 5 + [" 12+"] * 5 + ["ALL"] * 20
    rows = [
        make_document(
            raw_id, show_id="hot", rating=rating, exported_at=export_time(raw_id)
        )
        for raw_id, rating in enumerate(ratings)
    ]
    with force_partitions(spark):
        raw_df = frame(spark, "raw_titles", [*reversed(rows), make_document(500)])
        history_df = versions.version_history(raw_df, min_hot_rows=10)
        assert_rows(
            history_df.drop(*versions.VALUE_FIELDS),
            [
                ("hot", 1, 0, export_time(0), export_time(70), []),
                ("hot", 2, 70, export_time(70), export_time(80), ["rating"]),
                ("hot", 3, 80, export_time(80), None, ["rating"]),
                ("s500", 1, 500, datetime(2022, 3, 1), None, []),
            ],
        )
