"""Model tests: holdout accuracy, no label leakage, and a prediction for every title."""

from __future__ import annotations

import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from showloom import TableFolder
from showloom.models import bayes, gaps, queries, themes
from showloom.staging.titles import latest_documents
from tests.support import (
    assert_rows,
    make_document,
    fetch,
    frame,
    group_by_key,
    force_partitions,
    collect_plan_metrics,
)

RUNS = {
    queries.cluster_titles_by_theme: ["small", "odd", "empty"],
    queries.predict_content_rating: ["large"],
    queries.predict_country: ["large"],
    queries.predict_movie_minutes: ["large"],
    queries.suggest_genres: ["large"],
}
PREDICTORS = [
    gaps.predict_ratings,
    gaps.predict_minutes,
    gaps.predict_countries,
    gaps.predict_genres,
]


def _train_test_split(rows):
    train, test = (
        [row for row in rows if row.split_name == name] for name in ("train", "test")
    )
    assert len(test) >= 500
    return train, test


@pytest.mark.parametrize(
    "query", [queries.predict_content_rating, queries.predict_country]
)
def test_classifiers_beat_majority_class_baseline(rows_of, query):
    train, test = _train_test_split(rows_of(query, "large"))
    ((majority_label, _),) = Counter(row[1] for row in train).most_common(1)
    accuracy = mean(row[1] == row[3] for row in test)
    assert accuracy >= mean(row[1] == majority_label for row in test) + 0.2


def test_predicted_minutes_beat_mean_baseline(rows_of):
    train, test = _train_test_split(rows_of(queries.predict_movie_minutes, "large"))
    mean_minutes = mean(row.minutes for row in train)
    mae = mean(abs(row.minutes - row.predicted_minutes) for row in test)
    assert mae <= 0.85 * mean(abs(row.minutes - mean_minutes) for row in test)


def test_suggested_genres_beat_top_three_baseline(rows_of, folders):
    show_genres = fetch(
        folders["large"],
        """SELECT show_id, name FROM document_items WHERE dimension = 'genres' AND raw_id IN (
               SELECT max_by(raw_id, (exported_at, raw_id)) FROM documents
               GROUP BY trim(show_id, ' '))""",
    )
    genres = group_by_key(show_genres)
    train, test = _train_test_split(rows_of(queries.suggest_genres, "large"))
    top_genres = dict(
        Counter(name for row in train for name in genres[row.show_id]).most_common(3)
    )
    hit_rate = mean(
        not genres[row.show_id].isdisjoint(row.suggested_genres) for row in test
    )
    assert (
        hit_rate
        >= mean(not genres[row.show_id].isdisjoint(top_genres) for row in test) + 0.2
    )
    assert all(len(set(row.suggested_genres)) == 3 for row in test)


@pytest.mark.parametrize("predict", PREDICTORS)
def test_predicts_every_title_without_label_leakage(spark, folders, predict):
    titles = latest_documents(TableFolder(spark, folders["odd"])["raw_titles"])
    label_col = dict(zip(PREDICTORS, ["rating", "duration", "country", "listed_in"]))[
        predict
    ]
    altered_label = F.when(F.col("release_year") >= 2021, "500 min").otherwise(
        F.col(label_col)
    )
    predictions = [(row.show_id, row[-1]) for row in predict(titles).collect()]
    eligible_titles = (
        titles.filter("show_type = 'Movie'") if label_col == "duration" else titles
    )
    assert_rows(
        eligible_titles.select("show_id"), [(show_id,) for show_id, _ in predictions]
    )
    assert all(prediction not in (None, []) for _, prediction in predictions)
    relabelled = predict(titles.withColumn(label_col, altered_label))
    assert_rows(relabelled.select("show_id", relabelled.columns[-1]), predictions)


@pytest.mark.parametrize(
    ("predict", "only_label", "nothing"),
    list(zip(PREDICTORS, ["12+", 95.0, "Norland", ["Drama"]], [None, None, None, []])),
)
def test_handles_single_row_and_empty_training_sets(
    spark, predict, only_label, nothing
):
    minimal_title = {"show_id": "bare", "show_type": "Movie"}
    for year, expected in ((None, only_label), (2021, nothing)):
        titles = frame(
            spark, "raw_titles", [make_document(1, release_year=year), minimal_title]
        )
        assert [row[-1] for row in predict(titles).collect()] == [expected] * 2


def test_predicts_many_labels_from_rare_words_in_large_vocabulary(spark):
    def make_text(n: int) -> str:
        return " ".join(
            [f"mark{n % 300}", *(f"filler{n % 300 * 30 + w}" for w in range(30))]
        )

    rows = [
        make_document(n, rating=f"r{n % 300}", description=make_text(n))
        for n in range(600)
    ]
    rows += [make_document(600, rating="r7", description="rarest")]
    cases = {f"s{700 + n}": (f"mark{n}", f"r{n}") for n in range(300)} | {
        "last": ("rarest", "r7")
    }
    rows += [
        make_document(0, show_id=key, rating=None, description=cases[key][0])
        for key in cases
    ]
    predicted = gaps.predict_ratings(frame(spark, "raw_titles", rows)).filter(
        "rating IS NULL"
    )
    expected = [(key, rating) for key, (_, rating) in cases.items()]
    assert_rows(predicted.select("show_id", "predicted_rating"), expected)


def test_common_words_do_not_fan_out_per_title_and_label(spark):
    text = " ".join(f"word{n}" for n in range(10))
    rows = [
        make_document(n, rating=f"r{n % 100}", description=text) for n in range(300)
    ]
    predicted = gaps.predict_ratings(frame(spark, "raw_titles", rows))
    assert max(collect_plan_metrics(predicted, "numOutputRows")) <= 20 * len(rows)


def test_genre_ranking_avoids_fan_out_and_is_independent_of_broadcast_limit(
    spark, monkeypatch
):
    def make_title(n: int) -> dict:
        text = f"the tale of w{n % 7} and v{n % 31} in u{n}"
        genres = f"g{n % 40}, g{n % 9}" if n % 4 else None
        return make_document(n, listed_in=genres, description=text if n % 50 else None)

    titles = frame(spark, "raw_titles", map(make_title, range(300)))
    suggested = gaps.predict_genres(titles)
    assert max(collect_plan_metrics(suggested, "numOutputRows")) <= 20 * 300
    for broadcast_limit in (0, 400):
        monkeypatch.setattr(bayes, "BROADCAST_ENTRIES", broadcast_limit)
        monkeypatch.setattr(bayes, "NUMBERS_PER_BLOCK", 500)
        assert_rows(gaps.predict_genres(titles), suggested.collect())


def test_rare_word_join_shuffles_one_value_per_title_word_and_genre(spark, monkeypatch):
    num_titles, num_words, num_genres = 2000, 10, 50
    text = " ".join(f"word{n}" for n in range(num_words))
    rows = [
        make_document(
            n, title=None, description=text, listed_in=f"Genre {n % num_genres:02d}"
        )
        for n in range(num_titles)
    ]
    monkeypatch.setattr(bayes, "BROADCAST_ENTRIES", 0)
    with force_partitions(spark):
        suggested = gaps.predict_genres(frame(spark, "raw_titles", rows))
        assert (
            max(collect_plan_metrics(suggested, "dataSize"))
            <= 10 * num_titles * num_words * num_genres
        )
    tied_genres = ["Genre 00", "Genre 01", "Genre 02"]
    assert_rows(suggested, [(row["show_id"], "train", tied_genres) for row in rows])


def test_rare_word_in_large_vocabulary_affects_predicted_minutes(spark):
    rng = random.Random(2)
    filler_texts = [
        " ".join(f"w{w}" for w in rng.sample(range(1000), 80)) for _ in range(800)
    ]
    rows = [make_document(n, description=text) for n, text in enumerate(filler_texts)]
    rows += [
        make_document(800 + n, description="saga", duration="200 min")
        for n in range(30)
    ]
    rows += [make_document(900, description="saga", duration=None)]
    predicted = gaps.predict_minutes(frame(spark, "raw_titles", rows)).filter(
        "minutes IS NULL"
    )
    assert predicted.first().predicted_minutes > 140


def test_themes_recover_synthetic_topics(spark):
    rng = random.Random(9)
    topics = ("sea", "sky", "war", "art")
    rows = [
        (f"{topic}{n}", " ".join(f"the {topic}{w}" for w in rng.sample(range(25), 5)))
        for topic in topics
        for n in range(150)
    ]
    titles = frame(
        spark, "show_id string, description string", [*rows, ("nil", None), ("the", "")]
    )
    assignments = themes.find_themes(titles, themes=len(topics)).collect()
    assert len(assignments) == len(rows) + 2
    assert {row.show_id for row in assignments if row.theme_id < 0} == {"nil", "the"}
    assert mean(row.theme.startswith(row.show_id[:3]) for row in assignments) > 0.95


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_every_title_gets_one_theme(rows_of, folders, tables):
    ids = fetch(folders[tables], "SELECT DISTINCT trim(show_id, ' ') FROM documents")
    assignments = rows_of(queries.cluster_titles_by_theme, tables)
    assert sorted(row[:1] for row in assignments) == sorted(
        row for row in ids if row != (None,)
    )
    assert all(None not in row for row in assignments)
