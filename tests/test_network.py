"""Network job tests, using in-memory reference algorithms and synthetic communities."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from showloom.network import circles, queries, reach
from showloom.network.suggestions import suggest_actors
from tests.support import (
    assert_rows,
    assert_same_rows,
    connected_components,
    fetch,
    frame,
    group_by_key,
    force_partitions,
    collect_plan_metrics,
    shortest_path_lengths,
    write_tables,
)

RUNS = {
    queries.suggest_actors_for_directors: ["odd", "empty"],
    queries.costar_communities: ["small", "empty"],
    queries.actor_influence: ["small", "odd", "empty"],
    queries.costar_components: ["small", "odd", "empty"],
    queries.costar_distance: ["small", "odd", "empty"],
}

parametrize_tables = pytest.mark.parametrize("tables", ["small", "odd", "empty"])


class InMemoryNetwork:
    """Reference implementation of the co-star graph, backed by dictionaries."""

    def __init__(self, credits):
        self.casts = group_by_key(credits)
        self.shows = group_by_key((actor, show) for show, actor in credits)

    def costars(self, actor):
        return (costar for show in self.shows[actor] for costar in self.casts[show])

    def distances(self):
        ranked_actors = sorted(
            self.shows, key=lambda actor: (-len(self.shows[actor]), actor)
        )
        hops = (
            shortest_path_lengths(ranked_actors[0], self.costars)
            if ranked_actors
            else {}
        )
        return [(actor, hops.get(actor)) for actor in self.shows]

    def influence(self, passes):
        scores = {actor: 1 / len(self.shows) for actor in self.shows}
        for _ in range(passes):
            contributions = {
                show: sum(scores[actor] / len(self.shows[actor]) for actor in cast)
                / len(cast)
                for show, cast in self.casts.items()
            }
            scores = {
                actor: 0.15 / len(self.shows)
                + 0.85 * sum(contributions[show] for show in shows)
                for actor, shows in self.shows.items()
            }
        return scores.items()


@parametrize_tables
def test_components_match_reference(rows_of, folders, tables):
    network = InMemoryNetwork(fetch(folders[tables], "FROM credits"))
    components = connected_components(network.shows, network.costars)
    expected = [
        (actor, min(members), len(members))
        for members in components
        for actor in members
    ]
    assert_same_rows(rows_of(queries.costar_components, tables), expected)


@parametrize_tables
def test_distances_match_reference(rows_of, folders, tables):
    expected = InMemoryNetwork(fetch(folders[tables], "FROM credits")).distances()
    assert_same_rows(rows_of(queries.costar_distance, tables), expected)


def test_degrees_of_separation_traverses_long_chain(spark):
    credits = [(f"s{n}", f"a{n + offset}") for n in range(41) for offset in (0, 1)]
    credits += [("apart", "hermit"), ("solo", "a0"), ("duo", "a0"), ("duo", "friend")]
    actual = reach.degrees_of_separation(frame(spark, "rt_show_casting", credits))
    assert_rows(actual, InMemoryNetwork(credits).distances())


@parametrize_tables
def test_influence_matches_reference(rows_of, folders, tables):
    expected = InMemoryNetwork(fetch(folders[tables], "FROM credits")).influence(20)
    assert_same_rows(rows_of(queries.actor_influence, tables), expected)


def test_influence_handles_skewed_actor_and_show_keys(spark):
    credits = [(f"s{n}", "narrator") for n in range(11_000)]
    credits += [(f"s{n}", f"a{n // 3}") for n in range(11_000)]
    credits += [("crowd", f"a{n}") for n in range(11_000)]
    scores = reach.influence(frame(spark, "rt_show_casting", credits), passes=2)
    assert_rows(scores, InMemoryNetwork(credits).influence(2))


def _generate_clustered_credits(
    num_clusters: int = 8, actors_per_cluster: int = 25, shows_per_cluster: int = 30
) -> list[tuple[str, str]]:
    """Generate clustered credits, with a few cross-cluster guests and one hub actor."""
    rng, credits = random.Random(8), set()
    for cluster in range(num_clusters):
        for show in range(shows_per_cluster):
            cast = [
                f"{cluster}-{actor}"
                for actor in rng.sample(range(actors_per_cluster), 5)
            ]
            guest = f"{rng.randrange(num_clusters)}-{rng.randrange(actors_per_cluster)}"
            cast += [candidate for candidate in ("star", guest) if rng.random() < 0.2]
            credits |= {(f"{cluster}-{show}", actor) for actor in cast}
    return sorted(credits)


def _get_cluster_label(actor_id: str) -> str:
    return actor_id.partition("-")[0]


def _compute_purity(pairs) -> float:
    """Return the fraction of (group, label) pairs that have their group's most frequent label."""
    counts = group_by_key(
        (group, (n, label)) for (group, label), n in Counter(pairs).items()
    )
    return sum(max(label_counts)[0] for label_counts in counts.values()) / len(pairs)


def test_communities_recover_synthetic_clusters_regardless_of_partitioning(
    spark, tmp_path
):
    folder = write_tables(tmp_path, rt_show_casting=_generate_clustered_credits())
    assignments = queries.costar_communities(spark, folder).collect()
    pairs = [
        (row.community_id, _get_cluster_label(row.actor_id)) for row in assignments
    ]
    assert _compute_purity(pairs) > 0.95
    assert (
        _compute_purity([(cluster, community) for community, cluster in pairs]) > 0.95
    )
    with force_partitions(spark, 3):
        assert_rows(queries.costar_communities(spark, folder), assignments)


def test_single_show_actors_are_aggregated_before_edge_shuffle(spark):
    credits = [(f"s{n % 2}", f"extra{n}", 1, 10) for n in range(2000)]
    credits += [(f"s{n}", "lead", 3, 7) for n in range(3)]
    shows = frame(
        spark, "show_id string, circle long", [("s0", 1), ("s1", 2), ("s2", 2)]
    )
    schema = "show_id string, actor_id string, shows long, vote long"
    with force_partitions(spark):
        edges = circles._compute_community_edges(frame(spark, schema, credits), shows)
        assert sum(collect_plan_metrics(edges, "shuffleRecordsWritten")) < 200
    assert_rows(edges, [(1, 1, 20_000), (1, 2, 7), (2, 1, 7), (2, 2, 20_028)])


def test_community_merges_are_transitive(spark):
    shows = frame(
        spark, "show_id string, circle long", [(f"s{n}", n) for n in range(6)]
    )
    merges = frame(spark, "circle long, other long", [(n, n + 1) for n in range(4)])
    assert_rows(
        circles.merge_communities(shows, merges).select("circle"),
        zip([4, 4, 4, 4, 4, 5]),
    )


@pytest.mark.parametrize("tables", ["small", "empty"])
def test_each_actor_has_one_community_within_their_component(rows_of, folders, tables):
    network = InMemoryNetwork(fetch(folders[tables], "FROM credits"))
    assignments = rows_of(queries.costar_communities, tables)
    assert sorted(row.actor_id for row in assignments) == sorted(network.shows)
    communities = group_by_key((row.community_id, row.actor_id) for row in assignments)
    assert all(
        row.community_size == len(communities[row.community_id]) for row in assignments
    )
    for community_id, members in communities.items():
        assert (
            community_id == min(members)
            and members <= shortest_path_lengths(community_id, network.costars).keys()
        )


def test_suggestions_recover_casts_of_held_out_shows(spark):
    credits = _generate_clustered_credits()
    shows = sorted({show for show, _ in credits})
    director_by_show = {show: f"d{index // 3}" for index, show in enumerate(shows)}
    held_out = set(shows[::3])
    train_credits = [(show, actor) for show, actor in credits if show not in held_out]
    train_directors = [
        pair for pair in director_by_show.items() if pair[0] not in held_out
    ]
    suggestions = suggest_actors(
        frame(spark, "rt_show_casting", train_credits),
        frame(spark, "rt_show_directors", train_directors),
    )

    train_pairs = {(director_by_show[show], actor) for show, actor in train_credits}
    test_pairs = {
        (director_by_show[show], actor) for show, actor in credits
    } - train_pairs
    suggested = set(map(tuple, suggestions.select("director_id", "actor_id").collect()))
    top_actors = dict(Counter(actor for _, actor in train_credits).most_common(10))
    assert not suggested & train_pairs
    assert len(suggested & test_pairs) > 0.4 * len(test_pairs)
    assert len(suggested & test_pairs) > 3 * sum(
        actor in top_actors for _, actor in test_pairs
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_every_director_gets_new_actors_up_to_suggestion_limit(
    rows_of, folders, tables
):
    network = InMemoryNetwork(fetch(folders[tables], "FROM credits"))
    directed = fetch(
        folders[tables], "SELECT director_id, show_id FROM rt_show_directors"
    )
    rows = rows_of(queries.suggest_actors_for_directors, tables)
    suggestions = group_by_key(
        (row.director_id, (row.place, row.actor_id)) for row in rows
    )
    for director, shows in group_by_key(
        pair for pair in directed if pair[0] is not None
    ).items():
        candidates = {
            actor
            for actor, actor_shows in network.shows.items()
            if not actor_shows & shows
        }
        actor_by_rank = dict(suggestions.pop(director, ()))
        assert set(actor_by_rank.values()) <= candidates
        assert sorted(actor_by_rank) == list(range(1, min(10, len(candidates)) + 1))
    assert not suggestions
