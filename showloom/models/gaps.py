"""Imputation models for the title fields that are most often missing.

Each function takes one row per title, with missing fields null, and predicts for every row, so the
held-out ``test`` split indicates how reliable the predictions for ``unlabelled`` titles are. No
labels or tokens are pruned: the classifiers are tables, and the regression uses feature hashing.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showloom.functions.lists import list_items
from showloom.functions.numbers import captured_int
from showloom.functions.text import words
from showloom.model import MOVIE
from showloom.models.bayes import predict_top_labels
from showloom.models.examples import is_training, split_examples, tag_tokens
from showloom.operators.frames import deduplicate_with_counts, union_all
from showloom.operators.joins import skew_join
from showloom.operators.ranking import top_per_group
from showloom.sources.scratch import materialize
from showloom.staging.titles import people

# While fitting the regression, each task holds about NUM_HASH_FEATURES**2 / 2 values in memory.
NUM_HASH_FEATURES = 2048

# Ridge strength: the coefficient of a feature that occurs in this many titles is shrunk by half.
RIDGE_TITLES = 10

# Minimum fraction of a person's titles from a country for it to count as a home country.
MIN_HOME_SHARE = 0.2


def _genre_tokens() -> dict[str, Column]:
    genres = list_items(F.col("listed_in"))
    return {"genre": genres, "main_genre": F.slice(genres, 1, 1)}


def predict_ratings(titles: DataFrame) -> DataFrame:
    """Predict each title's rating from its description, genres and type."""
    tokens = tag_tokens(
        word=words(F.col("description")), kind=F.array("show_type"), **_genre_tokens()
    )
    examples, training_size = split_examples(titles, F.col("rating"), tokens)
    return predict_top_labels(examples, training_size, F.array("label"), 1).select(
        "show_id",
        F.col("label").alias("rating"),
        "split_name",
        F.get("likeliest", 0).alias("predicted_rating"),
    )


def predict_genres(titles: DataFrame, top_k: int = 3) -> DataFrame:
    """Predict each title's ``top_k`` genres from its name and description, most likely first."""
    genres = list_items(F.col("listed_in"))
    tokens = tag_tokens(word=words(F.concat_ws(" ", "title", "description")))
    examples, training_size = split_examples(
        titles, F.when(F.size(genres) > 0, genres), tokens
    )
    ranked = predict_top_labels(
        examples, training_size, F.col("label"), top_k, drop=["label"]
    )
    return ranked.select(
        "show_id", "split_name", F.col("likeliest").alias("suggested_genres")
    )


def predict_minutes(titles: DataFrame) -> DataFrame:
    """Predict each movie's running time by ridge regression on genres, rating and description."""
    minutes = captured_int(F.col("duration"), r"^([0-9]{1,3}) min\z")
    tokens = tag_tokens(
        word=words(F.col("description")), rating=F.array("rating"), **_genre_tokens()
    )
    movies = titles.filter(F.col("show_type") == MOVIE)
    examples, training_size = split_examples(movies, minutes, tokens)
    prediction = F.lit(None).cast("double")
    if training_size:
        hashing_tf = HashingTF(
            numFeatures=NUM_HASH_FEATURES, inputCol="tokens", outputCol="features"
        )
        featurized = hashing_tf.transform(examples)
        training = featurized.filter(is_training())
        # Spark divides the penalty by the labels' standard deviation.
        penalty = (
            RIDGE_TITLES
            / training_size
            * training.agg(F.stddev_pop("label")).first()[0]
        )
        regression = LinearRegression(
            solver="normal", regParam=penalty, standardization=False
        )
        model = regression.fit(training)
        examples = model.transform(featurized)
        prediction = F.greatest("prediction", F.lit(0.0))
    result = examples.select("show_id", "label", "split_name", prediction)
    return result.toDF("show_id", "minutes", "split_name", "predicted_minutes")


def _score_home_countries(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute ``evidence`` per person and home country: its share of their titles above the prior.

    The denominator is smoothed by two extra titles, so people with few credits carry less weight.
    """
    counts = deduplicate_with_counts(
        training.select(F.explode("tokens").alias("person"), "label"), "titles"
    )
    total_titles = F.sum("titles").over(Window.partitionBy("person"))
    home_countries = counts.withColumn("career", total_titles).filter(
        f"titles / career >= {MIN_HOME_SHARE}"
    )
    return skew_join(home_countries, priors, "label").selectExpr(
        "person",
        "label",
        "prior",
        "(titles - career * prior) / (career + 2) AS evidence",
    )


def predict_countries(titles: DataFrame) -> DataFrame:
    """Predict each title's main country from where its directors and actors have worked before.

    The model is a table because there are too many people to fit in a task's memory. A country's
    score is its prior plus the evidence from the title's people who have it as a home country.
    Among countries with no such evidence, only the one with the highest prior can be predicted.
    """
    main_country = F.get(list_items(F.col("country")), 0)
    examples, training_size = split_examples(titles, main_country, people())
    result = examples.select(
        "show_id", F.col("label").alias("main_country"), "split_name"
    )
    if not training_size:
        return result.withColumn("predicted_country", F.lit(None).cast("string"))

    training = examples.filter(is_training())
    frequencies = training.groupBy("label").agg(
        (F.count("*") / training_size).alias("prior")
    )
    priors = materialize(frequencies, "priors")
    most_common = priors.orderBy(F.desc("prior"), "label").first()
    fallback = examples.select(
        "show_id",
        F.lit(most_common.label).alias("label"),
        F.lit(most_common.prior).alias("prior"),
    )
    credits = examples.select("show_id", F.explode("tokens").alias("person"))
    scores = (
        union_all(
            [
                skew_join(credits, _score_home_countries(training, priors), "person"),
                fallback,
            ]
        )
        .groupBy("show_id", "label")
        .agg(
            F.round(F.max("prior") + F.zeroifnull(F.sum("evidence")), 9).alias("score")
        )
    )
    best = top_per_group(scores, ["show_id"], [F.desc("score"), "label"], 1)
    return result.join(
        best.select("show_id", F.col("label").alias("predicted_country")), "show_id"
    )
