"""A product with twelve reviews whose reports are known to the cent."""

from __future__ import annotations

import datetime
from decimal import Decimal

from shelfline.plans import reports

ASIN = "0738700797"

# review_id, date, rating, votes, helpful (customer ids are made up for the test)
GOLDEN = [
    (3, "2001-12-16", 5, 5, 4),
    (4, "2002-01-07", 4, 5, 5),
    (5, "2002-01-24", 5, 8, 8),
    (6, "2002-01-28", 5, 0, 0),
    (7, "2002-02-06", 4, 16, 16),
    (8, "2002-02-14", 4, 5, 5),
    (9, "2002-03-23", 4, 6, 6),
    (10, "2002-05-23", 5, 8, 8),
    (11, "2003-02-25", 5, 8, 5),
    (12, "2003-11-25", 5, 5, 5),
    (13, "2004-02-11", 1, 13, 9),
    (14, "2005-02-07", 5, 0, 0),
]

CURVE = ["5.00", "4.50", "4.66", "4.75", "4.60", "4.50", "4.42", "4.50", "4.55", "4.60", "4.27", "4.33"]


def _reviews(spark):
    rows = [
        (rid, ASIN, f"CUST{rid:010d}", datetime.date.fromisoformat(d), r, v, h)
        for rid, d, r, v, h in GOLDEN
    ]
    return spark.createDataFrame(
        rows,
        "review_id long, asin string, customer_id string, review_date date, rating int, votes int, helpful int",
    )


def test_rating_curve_is_truncated_not_rounded(spark):
    out = reports.rating_evolution(_reviews(spark), asin=ASIN).orderBy("review_date", "rating")
    assert [r.running_avg for r in out.collect()] == [Decimal(x) for x in CURVE]


def test_extreme_reviews(spark):
    out = reports.extreme_reviews(_reviews(spark), asin=ASIN)
    top = [r.review_id for r in out.where("side = 'top'").orderBy("pos").collect()]
    bottom = [r.review_id for r in out.where("side = 'bottom'").orderBy("pos").collect()]
    assert top == [5, 10, 11, 12, 3]
    assert bottom == [13, 7, 9, 4, 8]
