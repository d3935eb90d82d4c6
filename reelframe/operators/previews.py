"""The first rows of the ten sorted reports, from one pass over the clean table.

Every clean row is unfolded into one small row for each report group it counts in,
and all reports are aggregated together: first by group and what is told apart
within it (years of a genre, genres of a director, titles of a year), then by
group.  The top rows of each report are kept while they are still spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.cleaning import NOT_AVAILABLE
from reelframe.operators.reports import COUNT, actor_pair_strings

# A group is named by a text or a number; ``within`` is what is told apart in it.
_GROUP = ["report_name", "text", "number"]
_WITHIN = ["within_text", "within_number"]


def _entry(report: str, text=None, number=None, within_text=None, within_number=None, episodes=None) -> Column:
    def part(value, kind: str, name: str) -> Column:
        return (F.lit(None) if value is None else value).cast(kind).alias(name)

    return F.struct(F.lit(report).alias("report_name"), part(text, "string", "text"), part(number, "double", "number"),
                    part(within_text, "string", "within_text"), part(within_number, "double", "within_number"), part(episodes, "int", "episodes"))


def _entries() -> Column:
    """All groups that a clean row belongs to."""
    c = F.col
    single = F.array(
        _entry("yearly_film_counts", number=c("ReleaseYear")),
        _entry("type_film_counts", number=c("IsMovies")),
        _entry("rating_film_counts", number=c("Rating")),
        _entry("episode_distribution", number=F.floor(c("EpisodeCount") / 10) * 10),
        _entry("most_episodes_per_year", number=c("ReleaseYear"), within_text=c("FilmName"), episodes=c("EpisodeCount")))
    many = [
        F.transform("Genres", lambda g: _entry("genre_film_counts", g)),
        F.transform("Genres", lambda g: _entry("average_film_per_genre", g, within_number=c("ReleaseYear"))),
        F.transform("Genres", lambda g: _entry("director_genre_diversity", c("Director"), within_text=g)),
        F.transform(F.filter("Actors", lambda a: a != NOT_AVAILABLE), lambda a: _entry("actor_film_counts", a)),
        F.transform(actor_pair_strings(c("Actors")), lambda p: _entry("actor_pair", p)),
    ]
    return F.concat(single, *(F.coalesce(m, F.slice(single, 1, 0)) for m in many))


def _documents() -> dict[str, list[Column]]:
    """The columns of each report, from its group and totals."""
    text, number = F.col("text"), F.col("number")
    titled = F.col("titled").alias(COUNT)
    return {
        "yearly_film_counts": [number.cast("int").alias("ReleaseYear"), titled],
        "genre_film_counts": [text.alias("Genres"), titled],
        "type_film_counts": [number.cast("int").alias("IsMovies"), titled],
        "actor_film_counts": [text.alias("Actors"), titled],
        "rating_film_counts": [number.cast("float").alias("Rating"), titled],
        "episode_distribution": [number.cast("bigint").alias("EpisodeBin"), titled],
        "most_episodes_per_year": [number.cast("int").alias("ReleaseYear"), F.col("most").alias("MaxEpisodes"),
                                   F.col("longest.title").alias("FilmWithMostEpisodes")],
        "average_film_per_genre": [text.alias("Genres"), F.col("average").alias("AvgFilmsPerYear")],
        "actor_pair": [text.alias("ActorPairs"), F.col("rows").alias("Appearances")],
        "director_genre_diversity": [text.alias("Director"), F.col("texts").alias("GenreDiversity")],
    }


def report_previews(clean: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows of each sorted report as JSON objects, nulls kept and a NaN rating as the bare NaN token."""
    rows = clean.select(F.col("FilmName").isNotNull().cast("int").alias("titled"), F.explode(_entries()).alias("e")).select("titled", "e.*")
    apart = rows.groupBy(*_GROUP, *_WITHIN).agg(F.sum("titled").alias("titled"), F.count(F.lit(1)).alias("rows"), F.max("episodes").alias("most"))
    longest = F.min(F.struct(F.col("most").isNull(), -F.col("most").cast("bigint"), F.col("within_text").isNull(), F.col("within_text").alias("title")))
    groups = apart.groupBy(*_GROUP).agg(
        F.sum("titled").alias("titled"), F.sum("rows").alias("rows"), F.max("most").alias("most"), longest.alias("longest"),
        F.count("within_text").alias("texts"), F.try_divide(F.sum("titled"), F.count("within_number")).cast("double").alias("average"))
    report = F.col("report_name")
    measure = (F.when(report.isin("episode_distribution", "most_episodes_per_year"), None).when(report == "average_film_per_genre", F.col("average"))
               .when(report == "actor_pair", F.col("rows")).when(report == "director_genre_diversity", F.col("texts")).otherwise(F.col("titled")))
    order = Window.partitionBy("report_name").orderBy(measure.desc_nulls_last(), F.asc_nulls_first("number"), F.asc_nulls_first("text"))
    document = F.coalesce(*(F.when(report == name, F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))
                            for name, columns in _documents().items()))
    return (groups.withColumn("preview_rank", F.row_number().over(order)).filter(F.col("preview_rank") <= n)
            .select("report_name", "preview_rank", F.replace(document, F.lit('"Rating":"NaN"'), F.lit('"Rating":NaN')).alias("row_json")))
