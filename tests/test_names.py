"""Linked tables of names, title suggestions, and fields that a crawl lost."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from reelframe.operators import catalogue as CAT
from reelframe.operators import names as N
from reelframe.operators.records import CRAWLED_FIELDS
from reelframe.plans import catalogue as P
from reelframe.plans import records as PR

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def current(spark, scale):
    return CAT.current_catalogue(spark.read.parquet(f"{data_dir(scale)}/film_records.parquet")).collect()


@SCALES
def test_title_suggestions_brute_force(spark, scale):
    matching = defaultdict(set)
    for f in current(spark, scale):
        words = (N.plain_title(f.FilmName) or "").split(" ")
        for i in range(len(words)):
            tail = " ".join(words[i:])
            for n in range(1, min(len(tail), 20) + 1):
                if not tail[:n].endswith(" "):
                    matching[tail[:n]].add((-(f.ReleaseYear if f.ReleaseYear is not None else -math.inf), f.link, f.FilmName))
    expected = {(typed, rank, link, name) for typed, films in matching.items() for rank, (_, link, name) in enumerate(sorted(films)[:10], 1)}
    got = [tuple(r) for r in P.title_suggestions(spark, data_dir(scale)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_plain_titles():
    assert N.plain_title("  ĐÊM\tTrắng ") == N.plain_title("dêm trắng") == "dem trang"
    assert N.plain_title("Straße") == "strasse" and N.plain_title(" ") == "" and N.plain_title(None) is None


@SCALES
def test_field_loss_brute_force(spark, scale):
    records = {r.record_id: r for r in spark.read.parquet(f"{data_dir(scale)}/film_records.parquet").collect()}
    crawls, began = defaultdict(list), {}
    for r in records.values():
        crawls[r.crawl_id].append(r)
        began[r.crawl_id] = min(began.get(r.crawl_id, r.scraped_at), r.scraped_at)
    got = {(r.crawl_id, r.field_name): r for r in PR.field_loss_per_crawl(spark, data_dir(scale)).collect()}
    assert len(got) == len(crawls) * len(CRAWLED_FIELDS)
    n2, x2 = 0, Counter()
    for crawl in sorted(crawls, key=lambda c: (began[c], c)):
        n1 = len(crawls[crawl])
        for field in CRAWLED_FIELDS:
            x1, r = sum(not (getattr(x, field) or "").strip() for x in crawls[crawl]), got[crawl, field]
            assert (r.records, r.missing) == (n1, x1)
            if not n2:
                assert r.earlier_share is None and r.score is None
                continue
            q = (x1 + x2[field]) / (n1 + n2)
            score = 0 if q in (0, 1) else (x1 / n1 - x2[field] / n2) / math.sqrt(q * (1 - q) * (1 / n1 + 1 / n2))
            assert r.earlier_share == pytest.approx(x2[field] / n2) and r.score == pytest.approx(score, abs=1e-9)
        n2 += n1
        x2.update({f: sum(not (getattr(x, f) or "").strip() for x in crawls[crawl]) for f in CRAWLED_FIELDS})
