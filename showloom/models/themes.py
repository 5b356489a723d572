"""Cluster titles into themes based on word co-occurrence in their descriptions.

Two short descriptions of the same theme seldom share a word, so titles are clustered on the
principal components of their TF-IDF vectors (latent semantic analysis) rather than on raw terms.
Feature hashing covers every term without having to store a vocabulary.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showloom.functions.literals import typed_literal
from showloom.functions.text import words
from showloom.operators.frames import union_all
from showloom.operators.ranking import top_per_group
from showloom.sources.scratch import materialize, materialize_with_count

# Computing the covariance matrix holds about NUM_HASH_FEATURES ** 2 / 2 values in memory per task.
NUM_HASH_FEATURES = 2048

# Terms in more than this fraction of descriptions are treated as stop words and down-weighted.
STOP_WORD_DOC_FREQ = 0.1

NUM_COMPONENTS = 12
WORDS_PER_NAME = 4
NO_THEME = {"theme_id": -1, "theme": "(undescribed)"}


def _build_theme_names(clustered: DataFrame) -> DataFrame:
    """Name each theme after the words that are both frequent in it and specific to it."""
    word_counts = (
        clustered.withColumn("word", F.explode("tokens"))
        .groupBy("theme_id", "word")
        .count()
    )
    weight = (
        F.col("count")
        / F.sum("count").over(Window.partitionBy("word"))
        * F.col("count")
    )
    top_words = top_per_group(
        word_counts.withColumn("weight", weight),
        ["theme_id"],
        [F.desc("weight"), "word"],
        WORDS_PER_NAME,
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("theme_id").agg(
        F.array_join(sorted_words, ", ").alias("theme")
    )


def _compute_idf_weights(term_counts: DataFrame) -> list[float]:
    """Return the inverse document frequency of each hashed term, down-weighting stop words."""
    idf_model = IDF(inputCol="counts", outputCol="weights").fit(term_counts)
    doc_freqs = np.array(idf_model.docFreq) / idf_model.numDocs
    return (
        idf_model.idf.toArray() / (1 + (doc_freqs / STOP_WORD_DOC_FREQ) ** 4)
    ).tolist()


def _compute_principal_components(tfidf: DataFrame) -> np.ndarray:
    """Return the top principal components of the TF-IDF vectors, with one row per hashed term."""
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(tfidf.select("profile")))
    covariance = matrix.computeCovariance().toArray()
    has_variance = covariance.diagonal() > 0
    components = np.zeros((NUM_HASH_FEATURES, NUM_COMPONENTS))
    eigenvectors = np.linalg.eigh(covariance[np.ix_(has_variance, has_variance)])[1][
        :, -NUM_COMPONENTS:
    ]
    components[has_variance, : eigenvectors.shape[1]] = eigenvectors
    return components


def _project_vector(vector: Column, components: np.ndarray) -> Column:
    """Project a sparse vector onto the principal components."""
    loadings = typed_literal(components.tolist(), "array<array<double>>")
    sparse = F.unwrap_udt(vector)

    def add_term(acc: Column, term: Column) -> Column:
        return F.zip_with(
            acc,
            loadings[term["indices"]],
            lambda x, loading: x + loading * term["values"],
        )

    terms = F.arrays_zip(
        sparse["indices"].alias("indices"), sparse["values"].alias("values")
    )
    return array_to_vector(
        F.aggregate(terms, F.array_repeat(F.lit(0.0), NUM_COMPONENTS), add_term)
    )


def find_themes(titles: DataFrame, themes: int = 16, seed: int = 1) -> DataFrame:
    """Assign each title a ``theme_id`` and a ``theme`` name built from its cluster's top words.

    Titles whose description has no tokens get ``NO_THEME``. If only one title has any tokens,
    there is nothing to cluster, so it gets ``NO_THEME`` too.
    """
    tokens = F.coalesce(words(F.col("description")), F.array()).alias("tokens")
    has_tokens = F.size("tokens") > 0
    docs, doc_count = materialize_with_count(
        titles.select("show_id", tokens), "texts", has_tokens
    )
    no_theme_columns = [F.lit(value).alias(name) for name, value in NO_THEME.items()]
    if doc_count < 2:
        return docs.select("show_id", *no_theme_columns)

    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="tokens", outputCol="counts"
    )
    term_counts = hashing_tf.transform(docs.filter(has_tokens))
    idf_weights = _compute_idf_weights(term_counts)
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="weights"
    )
    tfidf = Normalizer(inputCol="weights", outputCol="profile").transform(
        idf_scaler.transform(term_counts)
    )
    components = _compute_principal_components(tfidf)
    projected = tfidf.withColumn(
        "position", _project_vector(F.col("profile"), components)
    )
    features = Normalizer(inputCol="position", outputCol="features").transform(
        projected
    )
    features = materialize(features.select("show_id", "tokens", "features"), "points")
    clustered = (
        KMeans(k=themes, seed=seed, predictionCol="theme_id")
        .fit(features)
        .transform(features)
    )
    labelled = clustered.join(F.broadcast(_build_theme_names(clustered)), "theme_id")
    empty_docs = docs.filter(~has_tokens).select("show_id", *no_theme_columns)
    return union_all([labelled.select("show_id", "theme_id", "theme"), empty_docs])
