"""Table-driven cases for every cleaning rule and the small report rules, on made-up rows."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from reelframe.functions import cleaning as C
from reelframe.operators import reports as R
from reelframe.operators.catalogue import first_fitting_int
from reelframe.operators.clean import clean_films

NBSP = "\u00a0"
NFD_SERIES = unicodedata.normalize("NFD", "Phim bộ")


def _one(spark, expr, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_series_flag(spark):
    assert _one(spark, C.series_flag, ["Phim bộ", "Phim lẻ", "phim bộ", None, " Phim bộ", NFD_SERIES]) == \
        [1, 0, 0, 0, 0, 0]


def test_release_year(spark):
    assert _one(spark, C.release_year, ["2022", "2019-2021", "20245", "99", "N/A", None, "dự kiến", "٢٠٢٠"]) == \
        [2022, 2019, 2024, None, None, None, None, None]


def test_episode_count(spark):
    assert _one(spark, C.episode_count, ["10 Tập", "0 Tập", "3232 Tập", "12/24", "? Tập", None, " 16 ",
                                         "99999999999 Tập"]) == [10, 0, 3232, 12, None, None, 16, None]


def test_aired_episode(spark):
    rows = [("Tập 5", "10"), ("Tập 5", " 10 "), ("Tập 5", "10 Tập"), ("Tập 10", "10"), ("Tập 5", None),
            ("Full", "10"), (None, "10"), ("Tập 5", f"{NBSP}10\t"), ("Tập 5", "+10"), ("Tập 5", "5/16")]
    df = spark.createDataFrame(rows, "p string, e string")
    got = [r[0] for r in df.select(C.aired_episode(F.col("p"), F.col("e"))).collect()]
    assert got == [5, 5, None, None, None, None, None, 5, 5, None]


def test_condition_label(spark):
    assert _one(spark, C.condition_label, ["Đang chiếu", "Hoàn thành", "Đang cập nhật", "Trailer", None,
                                           " Hoàn thành"]) == \
        ["Ongoing", "Completed", "Updating", "Unknown", "Unknown", "Unknown"]


def test_genre_list(spark):
    assert _one(spark, C.genre_list, ["A, B", "a,,b,", "", None, f" {NBSP}Hài\t, Gia Đình\n"]) == \
        [["A", "B"], ["a", "", "b", ""], [""], None, ["Hài", "Gia Đình"]]


def test_director_name(spark):
    assert _one(spark, C.director_name, ["Đang cập nhật", " Đang cập nhật ", "N/A", "A, B", None, "\tX\u3000"]) == \
        ["Updating", "Đang cập nhật", "N/A", "A, B", None, "X"]


def test_actor_list(spark):
    assert _one(spark, C.actor_list, ["A,B", "N/A", "Đang cập nhật", None, " Đang cập nhật"]) == \
        [["A", "B"], ["N/A"], None, None, ["Đang cập nhật"]]


def test_rating_value(spark):
    got = _one(spark, C.rating_value, ["8.0", "nan", "NaN", "8,5", "N/A", "", None, " 7.5 ", "10", "1e39", "8.3"])
    assert got[0] == 8.0 and math.isnan(got[1]) and math.isnan(got[2])
    assert got[3:7] == [None, None, None, None]
    assert got[7] == 7.5 and got[8] == 10.0 and got[9] is None
    assert abs(got[10] - 8.3) < 1e-6


def test_first_fitting_int(spark):
    assert _one(spark, first_fitting_int, ["Tập 99999999999 (16/16)", "Tập 12 Vietsub", "Full", None]) == \
        [16, 12, None, None]


def _clean(spark, rows):
    cols = ["record_id", "name", "link", "kind", "year_text", "progress", "episodes", "state", "genres",
            "director", "actors", "rating"]
    schema = "record_id long, " + ", ".join(f"{c} string" for c in cols[1:])
    full = [(i, *r) for i, r in enumerate(rows)]
    return clean_films(spark.createDataFrame(full, schema))


def _film(name="F", year="2020", episodes="10 Tập", genres="X", director="D", actors="A", rating="8.0"):
    return (name, "https://films.example/p", "Phim bộ", year, "Tập 1", episodes, "Hoàn thành", genres,
            director, actors, rating)


def test_year_with_only_untitled_film_counts_zero(spark):
    clean = _clean(spark, [_film(name=None, year="2001"), _film(year="2002")])
    got = {r.ReleaseYear: r.FilmCount for r in R.yearly_film_counts(clean).collect()}
    assert got == {2001: 0, 2002: 1}


def test_actor_counts_skip_na(spark):
    clean = _clean(spark, [_film(actors="N/A, A")])
    assert [tuple(r) for r in R.actor_film_counts(clean).collect()] == [("A", 1)]


def test_episode_bins(spark):
    clean = _clean(spark, [_film(episodes=e) for e in ["0", "9", "10", "35", None]])
    assert [tuple(r) for r in R.episode_distribution(clean).collect()] == [(None, 1), (0, 2), (10, 1), (30, 1)]


def test_most_episodes_ties_to_smallest_title(spark):
    clean = _clean(spark, [_film(name="A", episodes="5"), _film(name="C", episodes="40"),
                           _film(name="B", episodes="40")])
    assert [tuple(r) for r in R.most_episodes_per_year(clean).collect()] == [(2020, 40, "B")]


def test_average_per_genre(spark):
    clean = _clean(spark, [_film(genres="G", year=y) for y in ["2020", "2020", "2021", None]]
                   + [_film(genres="H", year=None)])
    got = {r.Genres: r.AvgFilmsPerYear for r in R.average_film_per_genre(clean).collect()}
    assert got == {"G": 2.0, "H": None}


def test_actor_pairs_in_billing_order(spark):
    clean = _clean(spark, [_film(actors="B, A, B"), _film(actors="A"), _film(actors=None),
                           _film(actors="Đang cập nhật")])
    got = {r.ActorPairs: r.Appearances for r in R.actor_pair(clean).collect()}
    assert got == {"B & A": 1, "B & B": 1, "A & B": 1}


def test_director_genre_diversity(spark):
    clean = _clean(spark, [_film(genres="X, Y"), _film(genres="Y, Z")])
    assert [tuple(r) for r in R.director_genre_diversity(clean).collect()] == [("D", 3)]


@pytest.mark.parametrize("build", list(R.SORTED_REPORTS.values()))
def test_reports_on_empty_input(spark, build):
    assert build(_clean(spark, [])).count() == 0


def test_aired_episode_lenient_total(spark):
    rows = [("Tập 5", "10 Tập"), ("Tập 5", "? Tập"), ("Tập 12", "10 Tập"), ("Tập 5", "10")]
    df = spark.createDataFrame(rows, "p string, e string")
    got = [r[0] for r in df.select(C.aired_episode(F.col("p"), F.col("e"), lenient_total=True)).collect()]
    assert got == [5, None, None, 5]


def test_actor_pairs_unordered(spark):
    clean = _clean(spark, [_film(actors="B, A, B"), _film(actors="A, B")])
    got = {r.ActorPairs: r.Appearances for r in R.actor_pair(clean, unordered=True).collect()}
    assert got == {"A & B": 2}
