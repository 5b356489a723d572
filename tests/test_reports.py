"""Tests for business report row order and the error bounds of approximate aggregates."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from showloom.reports import queries
from tests.support import fetch, group_by_key, show, write_tables


@pytest.fixture
def three_years(tmp_path):
    return write_tables(
        tmp_path,
        shows=[
            show("s1", release_year=2015),
            show("s2"),
            show("s3", release_year=None),
        ],
        genres=[("dt0", "Farce"), ("dt1", "Drama")],
        rt_show_genres=[("s1", "dt0"), ("s1", "dt1"), ("s2", "dt1"), ("s3", "dt1")],
    )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_distinct_actors_is_within_five_percent(spark, folders, tables):
    exact_counts = fetch(
        folders[tables],
        """SELECT g.name, release_year, count(DISTINCT a.name)
           FROM current_titles JOIN current_items g USING (show_id)
                               JOIN current_items a USING (show_id)
           WHERE g.dimension = 'genres' AND a.dimension = 'casting'
           GROUP BY ROLLUP (g.name, release_year)""",
    )
    rows = queries.approx_distinct_actors(spark, folders[tables]).collect()
    estimates = {(row.genres, row.release_year): row.approx_actors for row in rows}
    assert len(rows) == len(exact_counts)
    for genre, year, num_actors in exact_counts:
        assert abs(estimates[genre, year] - num_actors) <= max(2, 0.05 * num_actors)


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_age_percentiles_are_observed_values_within_rank_tolerance(
    spark, folders, tables
):
    titles = fetch(
        folders[tables],
        """SELECT name, (date_added - make_date(release_year, 1, 1), show_id)
           FROM current_titles JOIN current_items USING (show_id)
           WHERE dimension = 'countries' AND release_year BETWEEN 1900 AND 9999""",
    )
    ages = {
        country: sorted(age for age, _ in pairs)
        for country, pairs in group_by_key(titles).items()
    }
    rows = queries.approx_age_when_added(spark, folders[tables]).collect()
    assert {row.country: row.num_titles for row in rows} == {
        c: len(a) for c, a in ages.items()
    }
    for country, count, *percentiles in rows:
        for quantile, age in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert age in ages[country]
            assert bisect_left(ages[country], age) <= (quantile + 0.005) * count
            assert bisect_right(ages[country], age) >= (quantile - 0.005) * count
