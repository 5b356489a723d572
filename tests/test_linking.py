"""Tests for record linkage between staged titles and stored shows, using attributes only."""

from __future__ import annotations

import random
import string
from statistics import mean

from showloom.matching import linking
from showloom.matching.linking import link_titles
from showloom.matching.queries import link_titles_across_catalogs
from tests.support import (
    assert_rows,
    make_document,
    fetch,
    frame,
    valid_warehouse,
    write_tables,
)

TITLES_SCHEMA = """show_id string, title string, people array<string>, show_type string,
             release_year int, duration string"""


def test_linking_has_high_precision_and_recall_despite_spelling_variants(
    spark, folders
):
    rows = link_titles_across_catalogs(spark, folders["large"]).collect()
    exact_title_matches = fetch(
        folders["large"],
        """SELECT show_id FROM shows JOIN (
               SELECT trim(show_id, ' ') AS show_id, max_by(title, (exported_at, raw_id)) AS title
               FROM raw_titles GROUP BY ALL) USING (show_id, title)""",
    )
    is_correct = {
        row.show_id: row.matched_show_id == row.show_id for row in rows if row.is_stored
    }
    matched_ids = [row.matched_show_id for row in rows if row.matched_show_id]
    assert len(set(matched_ids)) == len(matched_ids)
    assert sum(is_correct.values()) >= 0.95 * max(len(matched_ids), len(is_correct))
    assert (
        mean(
            is_correct[key]
            for key in is_correct.keys() - {key for (key,) in exact_title_matches}
        )
        >= 0.9
    )


def test_linking_is_one_to_one_and_ignores_matching_ids(spark, folders, tmp_path):
    staged = [
        make_document(7, title=" TIDE!", cast_list="Ann, Boh"),
        make_document(8, title="Tyde", duration=None),
        make_document(
            2, title="Dunes", director="Eve", cast_list="Cy", release_year=1990
        ),
        make_document(9, title=None, director=None, cast_list=None, release_year=None),
    ]
    folder = write_tables(tmp_path, **valid_warehouse(), raw_titles=staged)
    expected = [
        ("s7", False, "s1"),
        ("s8", False, None),
        ("s2", True, None),
        ("s9", False, None),
    ]
    assert_rows(link_titles_across_catalogs(spark, folder), expected)
    assert_rows(link_titles_across_catalogs(spark, folders["empty"]), [])


def test_shows_without_unique_features_are_linked_one_to_one(spark):
    def make_catalog(shows: list[tuple]):
        schema = "show_id string, title string, people array<string>, "
        schema += "show_type string, release_year int, duration string"
        return frame(
            spark, schema, [(*show, "Movie", 2018, "95 min") for show in shows]
        )

    cast = ["Ann", "Bo", "Cy", "Dee"]
    duplicates = [(f"copy{n}", "Tide", ["Eve"]) for n in range(300)]
    stored = [*duplicates, ("three", "Reef", cast[:3]), ("four", "Reef", cast)]
    stored += [("first", "Dunes", ["Fay", "Gus"]), ("second", "Dunes", ["Fay"])]
    staged = [*duplicates[:290], *((f"typo{n}", "Tyde", ["Eve"]) for n in range(15))]
    staged += [("a", "Reef", cast[:3]), ("b", "Reef", cast)]
    staged += [("c", "Dunes", ["Fay", "Gus"]), ("d", "Dunez", ["Fay", "Gus"])]
    rows = link_titles(make_catalog(staged), make_catalog(stored)).collect()
    links = dict(rows)
    assert len(links) == len(rows) and sorted(links.values()) == sorted(
        row[0] for row in stored
    )
    assert [links[key] for key in "abcd"] == ["three", "four", "first", "second"]
    assert sum(links[key] == key for key, *_ in duplicates[:290]) < 10


def test_skewed_actor_or_title_does_not_cause_pair_explosion(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_join = linking.product_join

    def product_join_spy(*args):
        pairs_df = original_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=14))

    shows = [
        (generate_word(), ["Star", *(generate_word() for _ in range(5))])
        for _ in range(500)
    ]
    shows += [("Untitled", [generate_word(), generate_word()]) for _ in range(500)]
    rows = [
        (f"s{n}", *show, "Movie", 2018, f"{n % 90} min") for n, show in enumerate(shows)
    ]
    catalog_df = frame(spark, TITLES_SCHEMA, rows)
    monkeypatch.setattr(linking, "product_join", product_join_spy)
    assert_rows(link_titles(catalog_df, catalog_df), [(row[0], row[0]) for row in rows])
    assert 0 < sum(pair_counts) < 40 * len(rows)


def test_finer_blocking_keys_preserve_all_pairs_despite_missing_fields(
    spark, monkeypatch
):
    rng = random.Random(5)

    def generate_show(n: int) -> tuple:
        title = "".join(
            rng.choices(["sea", "sky", "war", "x", "tide"], k=rng.randrange(5))
        )
        people = rng.sample("ABCD", rng.randrange(4))
        people += [f"p{rng.randrange(400)}" for _ in range(rng.choice([0, 0, 1, 3, 8]))]
        attribute_choices = (
            ["Movie", "TV Show", None],
            [2018, 2018, 2019, None],
            ["9 min", "8 min", None],
        )
        return (
            f"s{n}",
            title,
            people or rng.choice([[], None]),
            *map(rng.choice, attribute_choices),
        )

    left_df, right_df = (
        linking._group_show_versions(
            frame(spark, TITLES_SCHEMA, map(generate_show, range(600))), side
        )
        for side in linking.SIDES
    )
    listings = linking._build_listings(left_df.unionByName(right_df))
    monkeypatch.setattr(linking, "PAIRS_PER_HOLDER", 600)
    baseline_pairs = linking._score_candidate_pairs(listings).collect()
    assert len(baseline_pairs) > 1000
    monkeypatch.setattr(linking, "PAIRS_PER_HOLDER", 1)
    assert_rows(linking._score_candidate_pairs(listings), baseline_pairs)
