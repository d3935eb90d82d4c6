"""Names for people to find: linked tables of films, people and genres, and search-as-you-type suggestions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelframe.functions.shipping import ship_by_value
from reelframe.functions.text import items
from reelframe.operators.titles import fold_title, title_key
from reelframe.sources import outputs

# Names that stand for an unknown one, whatever their spelling.
UNKNOWN_NAMES = ["N/A", "Updating", "Đang cập nhật"]
# Longest typed text that has suggestions.
TYPED_LENGTH = 20


def film_names(films: DataFrame) -> DataFrame:
    """(link, role, name_key, position, name): every film's actors, directors and genres under one spelling each.

    Spellings that differ in case, Unicode form or spacing share a name_key.  Of
    them, the one found in the most films stands for all, ties to the smallest;
    actors and directors are people and share theirs.  ``position`` is the
    place of a name's first entry in its list, unknown names counted.
    """
    def entries(role: str, kind: str, names: Column) -> DataFrame:
        return (films.select("link", F.posexplode(names).alias("place", "text"))
                .select("link", F.lit(role).alias("role"), F.lit(kind).alias("kind"), (F.col("place") + 1).alias("position"), "text"))

    every = (entries("actor", "person", F.col("Actors")).union(entries("director", "person", items(F.col("Director"))))
             .union(entries("genre", "genre", F.col("Genres"))).withColumn("name_key", title_key("text"))
             .filter(~F.col("name_key").isin("", *map(fold_title, UNKNOWN_NAMES))))
    spelling = (every.groupBy("kind", "name_key", "text").agg(F.count_distinct("link").alias("films"))
                .groupBy("kind", "name_key").agg(F.min(F.struct(-F.col("films"), "text")).getField("text").alias("name")))
    return (every.groupBy("link", "role", "kind", "name_key").agg(F.min("position").alias("position"))
            .join(spelling, ["kind", "name_key"]).select("link", "role", "name_key", "position", "name"))


def write_star_schema(films: DataFrame, prefix: str) -> DataFrame:
    """Replace the tables ``films``, ``people``, ``genres`` and ``film_names`` behind ``prefix``; returns the last, which links them.

    Raises an error if a name in the linking table has no row in its own table.
    """
    films = outputs.replace(films, f"{prefix}films")
    links = outputs.replace(film_names(films), f"{prefix}film_names")
    genre = F.col("role") == "genre"
    for table, chosen in (("people", ~genre), ("genres", genre)):
        own = outputs.replace(links.filter(chosen).groupBy("name_key").agg(F.min("name").alias("name")), f"{prefix}{table}")
        if missing := links.filter(chosen).join(own, "name_key", "left_anti").take(1):
            raise ValueError(f"{prefix}{table} lacks {missing[0]['name_key']!r}")
    if missing := links.join(films, "link", "left_anti").take(1):
        raise ValueError(f"{prefix}films lacks {missing[0]['link']!r}")
    return links


def plain_title(name: str | None) -> str | None:
    """A title as typed without accents: case folded, marks removed, đ as d, white space as single spaces."""
    if name is None:
        return None
    letters = "".join(c for c in unicodedata.normalize("NFD", name.casefold()) if unicodedata.category(c) != "Mn")
    return " ".join(unicodedata.normalize("NFC", letters.replace("đ", "d")).split())


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_title, na_action="ignore")


# Spark copies a deterministic function into the filters on its result and would run it twice.
_plain = _plain.asNondeterministic()


def title_suggestions(films: DataFrame, k: int = 10) -> DataFrame:
    """For every text that begins a word of some title, the ``k`` newest films whose title goes on from there.

    The best films of a text are picked in every task before they meet, so a
    single letter that begins a third of all titles is no burden.
    """
    words = F.split("plain", " ")
    tails = F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, F.size(words)), " "))
    begins = F.flatten(F.transform(tails, lambda t: F.transform(F.sequence(F.lit(1), F.least(F.length(t), F.lit(TYPED_LENGTH))),
                                                                 lambda n: F.substring(t, F.lit(1), n))))
    typed = F.filter(F.array_distinct(begins), lambda t: ~t.endswith(" "))
    plain = films.select("link", "FilmName", "ReleaseYear", _plain("FilmName").alias("plain")).filter(F.col("plain") != "")
    order = Window.partitionBy("typed").orderBy(F.desc_nulls_last("ReleaseYear"), "link")
    return (plain.select("link", "FilmName", "ReleaseYear", F.explode(typed).alias("typed"))
            .withColumn("suggestion_rank", F.row_number().over(order)).filter(F.col("suggestion_rank") <= k)
            .select("typed", "suggestion_rank", "link", "FilmName"))


ship_by_value(__name__)
