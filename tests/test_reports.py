"""Reports and cleaning compared with independent DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from reelframe.operators import clean as clean_ops
from reelframe.operators import reports as R
from reelframe.plans import reports as P

ORDERED = [
    ("yearly_film_counts", R.YEARLY_FILM_COUNTS_SQL),
    ("genre_film_counts", R.GENRE_FILM_COUNTS_SQL),
    ("type_film_counts", R.TYPE_FILM_COUNTS_SQL),
    ("actor_film_counts", R.ACTOR_FILM_COUNTS_SQL),
    ("rating_film_counts", R.RATING_FILM_COUNTS_SQL),
    ("episode_distribution", R.EPISODE_DISTRIBUTION_SQL),
    ("most_episodes_per_year", R.MOST_EPISODES_PER_YEAR_SQL),
    ("average_film_per_genre", R.AVERAGE_FILM_PER_GENRE_SQL),
    ("actor_pair", R.ACTOR_PAIR_SQL),
    ("director_genre_diversity", R.DIRECTOR_GENRE_DIVERSITY_SQL),
    ("director_film_counts", R.DIRECTOR_FILM_COUNTS_SQL),
]

UNORDERED = [
    ("genre_year_counts", R.GENRE_YEAR_COUNTS_SQL),
    ("kind_year_counts", R.KIND_YEAR_COUNTS_SQL),
    ("actor_career_span", R.ACTOR_CAREER_SPAN_SQL),
    ("rating_stats_per_genre", R.RATING_STATS_PER_GENRE_SQL),
    ("yearly_genre_share", R.YEARLY_GENRE_SHARE_SQL),
    ("top_actors_per_genre", R.TOP_ACTORS_PER_GENRE_SQL),
    ("cleaning_quality_summary", R.CLEANING_QUALITY_SUMMARY_SQL),
    ("director_career_span", R.DIRECTOR_CAREER_SPAN_SQL),
    ("genre_rating_trend", R.GENRE_RATING_TREND_SQL),
    ("series_flag", P.SERIES_FLAG_SQL),
    ("release_year", P.RELEASE_YEAR_SQL),
    ("aired_episode", P.AIRED_EPISODE_SQL),
    ("episode_count", P.EPISODE_COUNT_SQL),
    ("condition_label", P.CONDITION_LABEL_SQL),
    ("genre_list", P.GENRE_LIST_SQL),
    ("director_name", P.DIRECTOR_NAME_SQL),
    ("actor_list", P.ACTOR_LIST_SQL),
    ("rating_value", P.RATING_VALUE_SQL),
    ("condition_counts", P.CONDITION_COUNTS_SQL),
]


def test_clean_films_matches_sql(spark, duck, tables_dir):
    assert_same_rows(P.clean_table(spark, tables_dir), duck, clean_ops.CLEAN_FILMS_OUTPUT_SQL)


@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
def test_sorted_report(spark, duck, tables_dir, name, sql):
    assert_same_rows(getattr(P, name)(spark, tables_dir), duck, sql, ordered=True)


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[n for n, _ in UNORDERED])
def test_report(spark, duck, tables_dir, name, sql):
    assert_same_rows(getattr(P, name)(spark, tables_dir), duck, sql)


def test_report_sums(spark, tables_dir):
    clean = P.clean_table(spark, tables_dir)
    titled = clean.filter("FilmName IS NOT NULL").count()
    for build in (R.yearly_film_counts, R.type_film_counts, R.rating_film_counts, R.episode_distribution):
        assert build(clean).agg({"FilmCount": "sum"}).first()[0] == titled
    sizes = clean.selectExpr("size(Actors) AS n").filter("n >= 2").selectExpr("sum(n * (n - 1) / 2)").first()[0]
    assert R.actor_pair(clean).agg({"Appearances": "sum"}).first()[0] == sizes


def test_report_previews(spark, tables_dir):
    import json

    prev = P.report_previews(spark, tables_dir).collect()
    names = {r.report_name for r in prev}
    assert names == set(R.SORTED_REPORTS)
    clean = P.clean_table(spark, tables_dir)
    for name, build in R.SORTED_REPORTS.items():
        top = [r.asDict() for r in build(clean).limit(5).collect()]
        mine = sorted((r for r in prev if r.report_name == name), key=lambda r: r.preview_rank)
        assert [r.preview_rank for r in mine] == list(range(1, len(top) + 1))
        for r, exp in zip(mine, top):
            got = json.loads(r.row_json)
            assert set(got) == set(exp)
            for k in exp:
                if isinstance(exp[k], float):
                    assert got[k] == pytest.approx(exp[k], rel=1e-6, nan_ok=True)
                else:
                    assert got[k] == exp[k]


def test_previews_read_the_table_once(spark, tables_dir):
    assert _physical_plan(P.report_previews(spark, tables_dir)).count("FileScan") == 1


def _physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_table", *R.SORTED_REPORTS])
def test_no_python_in_cleaning_or_reports(spark, tables_dir, name):
    plan = _physical_plan(getattr(P, name)(spark, tables_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInArrow" not in plan


def test_repartitioning_changes_no_report(spark, tables_dir):
    from conftest import norm_rows

    clean = P.clean_table(spark, tables_dir)
    for build in R.SORTED_REPORTS.values():
        one = norm_rows(build(clean.coalesce(1)).collect())
        many = norm_rows(build(clean.repartition(13)).collect())
        assert one == many
