"""Reports on catalogue trends over time and on duration and age distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showloom.functions.dates import month_index
from showloom.functions.lists import list_items
from showloom.functions.numbers import leading_number, mean_to_hundredths
from showloom.model import SERIES, Tables
from showloom.operators.measures import histogram_with_quantiles
from showloom.reports.business import movie_minutes, shows_per_genre_and_year
from showloom.staging.profiling import EARLIEST_RELEASE_YEAR, SEASONS_PATTERN

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
AGE_PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
OUTLIER_IQR_MULTIPLIER = 1.5
LAST_CALENDAR_YEAR = 9999


def calendar_year_changes(tables: Tables) -> DataFrame:
    """Return the year-over-year change in shows per genre, treating missing years as zero."""
    year = F.col("release_year").cast("long")
    prev_year_window = Window.partitionBy("genres").orderBy(year).rangeBetween(-1, -1)
    return (
        shows_per_genre_and_year(tables)
        .filter(F.col("release_year").isNotNull())
        .withColumn(
            "previous_shows", F.zeroifnull(F.sum("num_shows").over(prev_year_window))
        )
        .withColumn("diff_shows", F.col("num_shows") - F.col("previous_shows"))
        .withColumn("growth", F.try_divide("diff_shows", "previous_shows"))
    )


def monthly_growth(shows: DataFrame) -> DataFrame:
    """Count shows added per type and month, with running and trailing 12-month totals."""
    by_show = shows.dropna(subset="date_added").groupBy("show_id", "show_type")
    first_added = by_show.agg(
        F.trunc(F.min("date_added"), "month").alias("added_month")
    )
    monthly_counts = first_added.groupBy("show_type", "added_month").agg(
        F.count("*").alias("added")
    )
    month_window = Window.partitionBy("show_type").orderBy(
        month_index(F.col("added_month"))
    )
    return monthly_counts.withColumns(
        {
            "running_total": F.sum("added").over(month_window),
            "last_12_months": F.sum("added").over(month_window.rangeBetween(-11, 0)),
        }
    )


def duration_distribution(shows: DataFrame) -> DataFrame:
    """Return exact movie duration quartiles and short and long outlier counts per rating."""
    histogram = histogram_with_quantiles(
        movie_minutes(shows).dropna(subset="minutes"), "rating", "minutes", QUARTILES
    )
    minutes = F.col("minutes")
    iqr_margin = OUTLIER_IQR_MULTIPLIER * (F.col("p75") - F.col("p25"))

    def count_movies_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("frequency")).otherwise(0))

    return histogram.groupBy("rating").agg(
        F.sum("frequency").alias("movies"),
        *(F.max(quartile).alias(quartile) for quartile in QUARTILES),
        count_movies_if(minutes < F.col("p25") - iqr_margin).alias("short_outliers"),
        count_movies_if(minutes > F.col("p75") + iqr_margin).alias("long_outliers"),
    )


def series_lengths(shows: DataFrame) -> DataFrame:
    """Return season statistics and the share of series with multiple seasons, per rating.

    Duplicate rows for a series count once, using the highest season count.
    """
    duration = F.col("duration")
    seasons = F.col("seasons")
    return (
        shows.filter((F.col("show_type") == SERIES) & duration.rlike(SEASONS_PATTERN))
        .groupBy("show_id", "rating")
        .agg(F.max(leading_number(duration)).alias("seasons"))
        .groupBy("rating")
        .agg(
            F.count("*").alias("series"),
            mean_to_hundredths(seasons).alias("avg_seasons"),
            F.max(seasons).alias("max_seasons"),
            F.avg((seasons > 1).cast("int")).alias("renewed_share"),
        )
    )


def age_when_added(titles: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Estimate per-country percentiles of days from the start of the release year to date added.

    Percentiles come from mergeable, bounded-size sketches. The rank error is at most
    ``relative_error`` times the country's title count.
    """
    year = F.col("release_year")
    ages = titles.filter(
        year.between(EARLIEST_RELEASE_YEAR, LAST_CALENDAR_YEAR)
    ).select(
        F.datediff("date_added", F.make_date(year, F.lit(1), F.lit(1))).alias("age"),
        "country",
    )
    percentiles = F.percentile_approx(
        "age", list(AGE_PERCENTILES.values()), int(1 / relative_error)
    )
    summaries = (
        ages.withColumn("country", F.explode(list_items(F.col("country"))))
        .groupBy("country")
        .agg(F.count("*").alias("num_titles"), percentiles.alias("ages"))
    )
    age_cols = [
        F.col("ages")[index].alias(name) for index, name in enumerate(AGE_PERCENTILES)
    ]
    return summaries.select("country", "num_titles", *age_cols)
