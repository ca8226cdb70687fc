"""Catalog reports.

Every report works for all products at once (``asin=None``) or for one
product; the per-product reports partition by ``asin`` and the per-group
reports by ``group_name``.  Top-k per group uses ``row_number`` with a
``<= k`` filter, which Spark turns into a partial per-partition limit before
the shuffle (``WindowGroupLimit``), so a group holding most rows sends only k
rows per map task.  Aggregations run before joins, so joins see one row per
key instead of one per review.

Ties are broken by a key column so every report has one right answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.numeric import exact_mean, truncate_guarded, truncated_ratio
from shelfline.operators.closure import ancestors_with_self
from shelfline.operators.sizing import broadcast_if_small

REVIEW_COLUMNS = [
    "review_id",
    "asin",
    "customer_id",
    "review_date",
    "rating",
    "votes",
    "helpful",
]


def _for_asin(df: DataFrame, asin: str | None) -> DataFrame:
    if asin is None:
        return df.where(F.col("asin").isNotNull())
    return df.where(F.col("asin") == F.lit(asin))


def _top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, pos: str = "pos") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def extreme_reviews(reviews: DataFrame, asin: str | None = None, k: int = 5) -> DataFrame:
    """Each product's k highest- and k lowest-rated reviews, most helpful first.

    ``side`` is 'top' (rating descending, NULL first) or 'bottom' (rating
    ascending, NULL last); within a rating, helpful descending (NULL first),
    then review_id.  A review may appear on both sides.

    Reviews are scanned once: each row is paired with both sides, each side's
    rating order is written as two ascending sort keys, and one
    ``row_number`` over (asin, side) ranks both lists, keeping Spark's partial
    top-k before the shuffle.
    """
    base = _for_asin(reviews, asin).select(*REVIEW_COLUMNS)
    sides = base.withColumn("side", F.explode(F.array(F.lit("top"), F.lit("bottom"))))
    top = F.col("side") == "top"
    rating = F.col("rating").cast("long")
    # Top: NULL ratings first, then higher ratings; bottom: lower ratings
    # first, NULL ratings last.
    null_key = F.when(top, rating.isNotNull()).otherwise(rating.isNull())
    rating_key = F.when(top, -rating).otherwise(rating)
    ranked = _top_k(
        sides,
        ["asin", "side"],
        [
            null_key.asc(),
            rating_key.asc(),
            F.col("helpful").desc_nulls_first(),
            F.col("review_id").asc(),
        ],
        k,
    )
    return ranked.select(*REVIEW_COLUMNS, "side", F.col("pos").cast("int").alias("pos"))


def better_selling_similar(
    products: DataFrame, similar: DataFrame, asin: str | None = None
) -> DataFrame:
    """Similar products with a strictly lower (better) sales rank than the source.

    Columns: asin, similar_asin, title, salesrank (the target's).  Pairs with
    a NULL rank on either side are dropped; rank 0 is the best seller.
    """
    ranked = products.where(F.col("salesrank").isNotNull())
    src = ranked.select("asin", F.col("salesrank").alias("_src_rank"))
    dst = ranked.select(
        F.col("asin").alias("similar_asin"), "title", "salesrank"
    )
    edges = _for_asin(similar.select("asin", "similar_asin"), asin)
    return (
        edges.join(src, "asin")
        .join(dst, "similar_asin")
        .where(F.col("salesrank") < F.col("_src_rank"))
        .select("asin", "similar_asin", "title", "salesrank")
    )


def rating_evolution(
    reviews: DataFrame, asin: str | None = None, distinct_pairs: bool = True
) -> DataFrame:
    """Running mean rating over each product's distinct (date, rating) pairs.

    Same-day reviews with equal ratings count once.  Pairs are ordered by date,
    then rating (NULL last); the mean of the rated pairs so far is truncated
    toward zero to 2 decimals.  A product has at most one pair per day and
    rating, so even the busiest product's window stays small.  With
    ``distinct_pairs=False`` every review counts (``rating_evolution_all_reviews``).
    """
    if not distinct_pairs:
        return rating_evolution_all_reviews(reviews, asin)
    pairs = _for_asin(reviews, asin).select("asin", "review_date", "rating").distinct()
    w = (
        Window.partitionBy("asin")
        .orderBy(F.col("review_date").asc(), F.col("rating").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return pairs.select(
        "asin",
        "review_date",
        "rating",
        truncated_ratio(F.sum("rating").over(w), F.count("rating").over(w)).alias(
            "running_avg"
        ),
    )


def rating_evolution_all_reviews(reviews: DataFrame, asin: str | None = None) -> DataFrame:
    """Running mean rating over every review, repeats included.

    Reviews are ordered by date, rating (NULL last) and review_id.  The
    running totals are first computed per (product, date, rating) group, a
    set bounded by the date span whatever the product's size; each review then
    adds its position inside its group.  Columns: review_id, asin,
    review_date, running_avg.

    A missing rating is 0 with ``_rated`` 0.  So no key is NULL, and the
    positions and the join with the totals share one shuffle of the reviews.
    """
    group = ["asin", "review_date", "_rated", "_rating"]
    base = _for_asin(reviews, asin).select(
        "review_id",
        "asin",
        "review_date",
        F.col("rating").isNotNull().cast("int").alias("_rated"),
        F.coalesce("rating", F.lit(0)).alias("_rating"),
    )
    before = (
        Window.partitionBy("asin")
        .orderBy(F.col("review_date").asc(), F.col("_rated").desc(), F.col("_rating").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        base.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *group,
            F.coalesce(F.sum(F.col("_rating") * F.col("_n")).over(before), F.lit(0)).alias(
                "_sum_before"
            ),
            F.coalesce(F.sum(F.col("_rated") * F.col("_n")).over(before), F.lit(0)).alias(
                "_rated_before"
            ),
        )
    )
    in_group = Window.partitionBy(*group).orderBy("review_id")
    joined = base.withColumn("_k", F.row_number().over(in_group)).join(totals, group)
    total = F.col("_sum_before") + F.col("_rating") * F.col("_k")
    count = F.col("_rated_before") + F.col("_rated") * F.col("_k")
    return joined.select(
        "review_id", "asin", "review_date", truncated_ratio(total, count).alias("running_avg")
    )


def top_sellers_by_group(products: DataFrame, k: int = 10) -> DataFrame:
    """Each group's k products with the lowest positive sales rank, then by ASIN."""
    ranked = products.where(F.col("salesrank") > 0).select(
        "group_name", "asin", "title", "salesrank"
    )
    return _top_k(
        ranked,
        ["group_name"],
        [F.col("salesrank").asc(), F.col("asin").asc()],
        k,
        pos="_pos",
    ).drop("_pos")


def most_helpful_products(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products whose voted reviews have the highest mean helpful share.

    Means are ranked rounded to 9 decimals (so float summation order cannot
    reorder equal means), then by ASIN; the unrounded mean is returned.
    """
    means = (
        reviews.where(F.col("votes") > 0)
        .groupBy("asin")
        .agg(F.avg(F.col("helpful") / F.col("votes")).alias("avg_helpfulness"))
    )
    return (
        means.join(products.select("asin", "title"), "asin")
        .orderBy(
            F.round("avg_helpfulness", 9).desc_nulls_last(), F.col("asin").asc()
        )
        .limit(k)
        .select("asin", "title", "avg_helpfulness")
    )


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Every category with itself (depth 0) and each ancestor: category_id, ancestor_id, depth."""
    return ancestors_with_self(categories, "category_id", "parent_id").select(
        F.col("node").alias("category_id"),
        F.col("ancestor").alias("ancestor_id"),
        F.col("depth").cast("int").alias("depth"),
    )


def _route_ancestors(categories: DataFrame) -> DataFrame:
    return category_ancestors(categories).select(
        F.col("category_id").alias("_linked"), F.col("ancestor_id").alias("_anc")
    )


def _link_routes(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Links expanded to (link columns..., ``_met``: each category met on the walk).

    The closure has one row per (category, ancestor) pair, which depends on
    the category forest only; it is broadcast when its measured row count
    allows, so the links never shuffle for the expansion.
    """
    anc = broadcast_if_small(_route_ancestors(categories))
    return links.join(anc, links["category_id"] == anc["_linked"], "left").withColumn(
        "_met", F.coalesce(F.col("_anc"), F.col("category_id"))
    )


def product_category_closure(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product with every linked category and its ancestors, counting routes.

    Columns: asin, category_id, routes.  A product linked to two categories
    under one ancestor reaches that ancestor by two routes.
    """
    return (
        _link_routes(links.select("asin", "category_id"), categories)
        .groupBy("asin", F.col("_met").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("routes"))
    )


def positive_helpfulness(reviews: DataFrame, rating_above: int = 3) -> DataFrame:
    """Per product, the mean raw helpful count of its reviews rated above 3.

    Columns: asin, n_reviews, sum_helpful (0 when every count is NULL),
    avg_helpful (exact mean of the non-NULL helpful counts, as a double; NULL
    when every count is NULL).
    """
    return (
        reviews.where((F.col("rating") > rating_above) & F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.coalesce(F.sum("helpful"), F.lit(0)).cast("long").alias("sum_helpful"),
            F.count("helpful").alias("_n_helpful"),
        )
        .select(
            "asin",
            "n_reviews",
            "sum_helpful",
            F.try_divide(F.col("sum_helpful").cast("double"), F.col("_n_helpful").cast("double")).alias(
                "avg_helpful"
            ),
        )
    )


def most_helpful_categories(
    reviews: DataFrame,
    links: DataFrame,
    categories: DataFrame,
    k: int = 5,
    rating_above: int = 3,
) -> DataFrame:
    """The k categories with the highest mean positive-review helpfulness.

    Per product the exact mean helpful count of its reviews rated above 3 is
    taken to 18 decimals; per category the mean of those means over every
    route into it is truncated toward zero to 2 decimals.  Sums are formed
    per linked category before the (small) ancestor expansion, so the
    expansion never touches product rows.
    """
    per_product = (
        reviews.where((F.col("rating") > rating_above) & F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.sum("helpful").alias("_s"), F.count("helpful").alias("_c"))
        .where(F.col("_c") > 0)
        .select("asin", exact_mean(F.col("_s"), F.col("_c")).alias("_m"))
    )
    per_link = (
        links.select("asin", "category_id")
        .join(per_product, "asin")
        .groupBy("category_id")
        .agg(F.sum("_m").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    )
    per_category = (
        _link_routes(per_link, categories)
        .groupBy(F.col("_met").alias("category_id"))
        .agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
        .select(
            "category_id",
            truncate_guarded(F.col("_sum") / F.col("_cnt").cast("decimal(20,0)")).alias("avg_helpful"),
        )
    )
    top = per_category.orderBy(
        F.col("avg_helpful").desc_nulls_last(), F.col("category_id").asc()
    ).limit(k)
    names = categories.select("category_id", F.col("name").alias("category"))
    return top.join(names, "category_id", "left").select(
        "category_id", "category", "avg_helpful"
    )


def top_reviewers_by_group(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Each group's k customers with the most review rows.

    Columns: group_name, customer_id, n_reviews.  Ties go to the smaller
    customer id (NULL, one customer, last).  Counting happens right after the
    join with partial aggregation, so the busiest customer is collapsed
    map-side.
    """
    counts = (
        reviews.select("asin", "customer_id")
        .join(products.select("asin", "group_name"), "asin")
        .groupBy("group_name", "customer_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    return _top_k(
        counts,
        ["group_name"],
        [F.col("n_reviews").desc(), F.col("customer_id").asc_nulls_last()],
        k,
        pos="_pos",
    ).drop("_pos")
