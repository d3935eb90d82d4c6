"""Approximate per-genre statistics for dashboards over very large inputs.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna quantile
summaries): each task builds a small sketch per genre and only sketches are
shuffled, so a genre carried by a third of all rows costs no more memory than
a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.cleaning import NOT_AVAILABLE
from reelframe.operators.reports import each_item

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_actors_per_genre(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct real actors (not 'N/A', not empty) per genre."""
    real = F.filter("Actors", lambda a: (a != F.lit(NOT_AVAILABLE)) & (a != F.lit("")))
    return (each_item(clean, "Genres", real.alias("cast"))
            .select("Genres", F.explode_outer("cast").alias("actor"))
            .groupBy("Genres").agg(F.approx_count_distinct("actor", rsd).alias("actors_estimate")))


def approx_rating_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Count and approximate median and 90th percentile of known ratings per genre."""
    rated = clean.filter(F.col("Rating").isNotNull() & ~F.isnan("Rating"))
    q = F.percentile_approx("Rating", [0.5, 0.9], accuracy)
    return (each_item(rated, "Genres", "Rating")
            .groupBy("Genres").agg(F.count(F.lit(1)).alias("rated"), q.alias("q"))
            .select("Genres", "rated", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
