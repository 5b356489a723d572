"""Tests that streaming jobs match batch results regardless of batching, restarts and failures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from showloom import Store, TableFolder
from showloom.model import SCHEMAS
from showloom.sources.scratch import materialize
from showloom.streaming import intake, monitors, queries, upkeep
from showloom.streaming.feeds import read_parquet_stream, replay
from tests.odd_catalog import edge_case_catalog
from tests.support import (
    assert_rows,
    connect,
    make_document,
    fetch,
    frame,
    physical_plan,
    write_table,
)

# Maps each query to its job class and output table.
JOBS = {
    queries.stream_ingest_csv: (intake.StageRecords, "file_audit"),
    queries.stream_clean_titles: (intake.CleanTitles, "clean_titles"),
    queries.stream_dedupe_deliveries: (intake.DeduplicateDeliveries, "deliveries"),
    queries.stream_upsert_shows: (upkeep.UpsertShows, "shows"),
    queries.stream_genre_year_counts: (upkeep.CountGenreYears, "genre_year_counts"),
    queries.stream_daily_quality: (monitors.DailyQuality, "daily_quality"),
    queries.stream_unmatched_names: (monitors.UnknownNames, "unknown_names"),
}


def _inject_crash_after(method):
    def wrapper(*args):
        method(*args)
        raise RuntimeError("planted failure")

    return wrapper


def _run_with_crashes(spark, job_factory, table_name, landing_dir):
    """Stream a table as four files, crashing once just before and once just after a publish."""
    rows = edge_case_catalog()[table_name]
    for part, crash_after in enumerate([None, "apply", "process", None]):
        write_table(landing_dir / f"{part}.parquet", table_name, rows[part::4])
        job = job_factory()
        stream_df = read_parquet_stream(spark, str(landing_dir), SCHEMAS[table_name])
        if crash_after:
            setattr(job, crash_after, _inject_crash_after(getattr(job, crash_after)))
            with pytest.raises(Exception, match="planted failure"):
                job.catch_up(stream_df)
        job_factory().catch_up(stream_df)
    return Store(spark, job.store.root).current()


@pytest.fixture(scope="module")
def runs(spark, folders, tmp_path_factory):
    """Run each job with injected crashes and map its class to a future of its output tables.

    The jobs run concurrently because they spend most of their time waiting.
    """

    def run_job(job_class, work_dir):
        job_args = (
            [TableFolder(spark, folders["odd"])]
            if job_class is monitors.UnknownNames
            else []
        )
        table_name = "csv_records" if job_class is intake.StageRecords else "raw_titles"
        store = Store(spark, str(work_dir / "store"))
        return _run_with_crashes(
            spark,
            lambda: job_class(store, *job_args, appends_per_merge=2),
            table_name,
            work_dir / "landing",
        )

    job_classes = [
        upkeep.MaintainCasting,
        *(job_class for job_class, _ in JOBS.values()),
    ]
    with ThreadPoolExecutor(len(job_classes)) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("stream"))
            for job in job_classes
        }


def _assert_current_casts(casts_df, data_dir):
    rows = casts_df.collect()
    expected = fetch(
        data_dir, "SELECT show_id, name FROM current_items WHERE dimension = 'casting'"
    )
    assert sorted(row[:2] for row in rows) == sorted(expected)
    actors = {row[1:] for row in rows}
    assert (
        len(actors)
        == len({name for name, _ in actors})
        == len({key for _, key in actors})
    )


def test_casting_job_recovers_from_crashes_and_restarts(runs, folders):
    _assert_current_casts(
        upkeep.resolve_cast_names(runs[upkeep.MaintainCasting].result()), folders["odd"]
    )


@pytest.mark.parametrize("tables", ["small", "empty"])
def test_replayed_casts_match_batch_result(spark, folders, tables):
    _assert_current_casts(
        queries.stream_maintain_casting(spark, folders[tables]), folders[tables]
    )


def test_surrogate_keys_are_stable_and_links_reflect_latest_version(spark, store):
    job = upkeep.MaintainCasting(store)
    batches = [
        (make_document(5, show_id="s", cast_list="Cy, Bo"), ["dt000000", "dt000001"]),
        (make_document(6, show_id="s", cast_list="Ann, Cy"), ["dt000001", "dt000002"]),
        (make_document(1, show_id="s", cast_list="Bo"), ["dt000001", "dt000002"]),
        (make_document(7, show_id="s", cast_list=","), []),
    ]
    for batch_id, (document, expected_ids) in enumerate(batches):
        job.process(frame(spark, "raw_titles", [document]), batch_id)
        assert_rows(
            store.current()["rt_show_casting"].select("actor_id"), zip(expected_ids)
        )
    expected_members = [("dt000000", "Bo"), ("dt000001", "Cy"), ("dt000002", "Ann")]
    assert_rows(store.current()["casting"], expected_members)


def test_appends_are_compacted_in_tiers(spark, store):
    job = upkeep.UpsertShows(store, appends_per_merge=2)
    path_counts = []
    for batch_id in range(5):
        job.process(
            frame(spark, "raw_titles", [make_document(batch_id, show_id="s")]), batch_id
        )
        path_counts.append(len(store.current().paths("show_versions")))
    assert path_counts == [1, 1, 2, 1, 2]
    assert_rows(store.current()["shows"].select("raw_id"), [(4,)])


def test_replay_splits_multi_file_table_into_micro_batches(spark, store, tmp_path):
    for raw_id in range(5):
        write_table(
            tmp_path / "table" / f"{raw_id}.parquet",
            "raw_titles",
            [make_document(raw_id)],
        )
    stream_df = replay(spark, str(tmp_path / "table"), SCHEMAS["raw_titles"])
    assert upkeep.UpsertShows(store).catch_up(stream_df)["shows"].count() == 5
    assert store.current().notes["UpsertShows.batch_id"] == 2


def test_interleaved_jobs_sharing_a_store_each_process_all_rows(spark, store, tmp_path):
    for raw_id in range(2):
        write_table(
            tmp_path / "in" / f"{raw_id}.parquet",
            "raw_titles",
            [make_document(raw_id)] * 2,
        )
        for job_class in (upkeep.UpsertShows, intake.CleanTitles):
            job_class(store).catch_up(
                read_parquet_stream(spark, str(tmp_path / "in"), SCHEMAS["raw_titles"])
            )
    Store(spark, store.root).current().register_views()
    assert [spark.table(name).count() for name in ("shows", "clean_titles")] == [2, 4]


def test_small_batch_lookup_prunes_files_and_avoids_shuffle(spark, store, folders):
    titles_df = frame(
        spark,
        "raw_titles",
        [make_document(n, cast_list=f"Actor {n}") for n in range(60)],
    )
    for batch_id in range(2):
        upkeep.MaintainCasting(store, appends_per_merge=2).process(titles_df, batch_id)
        upkeep.CountGenreYears(store, appends_per_merge=2).process(titles_df, batch_id)
    known_names = monitors.UnknownNames(
        store, TableFolder(spark, folders["small"])
    ).known
    lookups = dict.fromkeys([upkeep.ACTORS, upkeep.COUNTED_TITLES], store.current())
    for lookup, release in (lookups | {monitors.KNOWN_NAMES: known_names}).items():
        stored_df = release[lookup.table]
        matched_df = lookup.matching(release, materialize(stored_df.limit(1), "keys"))
        assert len(matched_df.collect()) == 1
        files = set(stored_df.inputFiles())
        assert len(files.intersection(matched_df.inputFiles())) == 1 < len(files)
        assert "Exchange hashpartitioning" not in physical_plan(matched_df)


def test_delivery_deduplication_uses_streaming_state_instead_of_join(
    spark, store, tmp_path
):
    stream_df = read_parquet_stream(spark, str(tmp_path), SCHEMAS["raw_titles"])
    plan = physical_plan(intake.DeduplicateDeliveries(store).prepare(stream_df))
    assert "StreamingDeduplicate [fingerprint" in plan and "Join" not in plan
