"""Products reviewed together, against scores counted pair by pair."""

from __future__ import annotations

from collections import defaultdict

import pytest

from compare import data_dir
from shelfline import jobs


def all_scores(rows):
    baskets = defaultdict(set)
    for asin, customer in rows:
        if asin is not None and customer is not None:
            baskets[customer].add(asin)
    scores = defaultdict(lambda: defaultdict(float))
    for products in baskets.values():
        for p in products:
            for q in products - {p}:
                scores[p][q] += 1 / len(products)
    return scores


def check(rows, scores):
    found = defaultdict(dict)
    for r in rows:
        assert r.other_asin not in found[r.asin] and r.other_asin != r.asin
        found[r.asin][r.other_asin] = r.score
    assert set(found) <= set(scores)
    for p, others in scores.items():
        ranked = sorted(others.values(), reverse=True)
        tenth = ranked[9] if len(ranked) > 9 else 0
        got = found.get(p, {})
        assert len(got) <= 10 and all(abs(s - others[q]) <= 0.01 for q, s in got.items())
        assert all(q in got for q, s in others.items() if s > tenth + 0.01)
        assert all(others[q] >= tenth - 0.01 for q in got)
        assert len(got) == 10 or sum(s > 0.02 for s in ranked) < 10


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_reviews(spark, scale):
    root = data_dir(scale)
    reviews = jobs.read_table(spark, root, "reviews").select("asin", "customer_id").collect()
    check(jobs.products_reviewed_together(spark, root).collect(), all_scores(map(tuple, reviews)))
