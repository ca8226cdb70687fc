"""Jobs that serve products to customers: product documents and recommendations.

``product_documents`` nests everything the catalog knows about a product into
one row, for product pages or a search index.  ``recommend_products`` suggests
to each customer what is similar to the products they liked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.sizing import broadcast_if_small
from shelfline.plans.reports import _top_k, category_ancestors

DOCUMENT_SCHEMA = (
    "product_id bigint, asin string, title string, group_name string, salesrank int, "
    "category_paths array<array<struct<id:int,name:string>>>, similar array<string>, "
    "reviews array<struct<review_date:date,customer_id:string,rating:int,votes:int,helpful:int>>"
)


def category_paths(categories: DataFrame) -> DataFrame:
    """Per category, the categories from its root down to itself: category_id, path."""
    names = categories.select(F.col("category_id").alias("ancestor_id"), "name")
    step = F.struct((-F.col("depth")).alias("at"), F.col("ancestor_id").alias("id"), "name")
    return (
        category_ancestors(categories)
        .join(names, "ancestor_id")
        .groupBy("category_id")
        .agg(F.sort_array(F.collect_list(step)).alias("_steps"))
        .select(
            "category_id",
            F.transform("_steps", lambda s: F.struct(s["id"].alias("id"), s["name"].alias("name"))).alias("path"),
        )
    )


def _sorted_lists(df: DataFrame, order: str, name: str, value: Column) -> DataFrame:
    """Per ASIN, ``value`` of all its rows as one array in the order of a column."""
    rows = F.sort_array(F.collect_list(F.struct(F.col(order).alias("order"), value.alias("value"))))
    return (
        df.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(rows.alias("_rows"))
        .select("asin", F.col("_rows.value").alias(name))
    )


def product_documents(cat: dict[str, DataFrame]) -> DataFrame:
    """One nested document per row of ``products``, with the columns of ``DOCUMENT_SCHEMA``.

    Category paths are ordered by the linked category, similar products by ASIN
    and reviews by review_id.  Lists without entries are empty.  Every part is
    grouped by ASIN before it meets the products, so all joins use one
    partitioning and no product's lists multiply each other.
    """
    paths = broadcast_if_small(category_paths(cat["categories"]))
    links = cat["product_categories"].join(paths, "category_id")
    review = F.struct("review_date", "customer_id", "rating", "votes", "helpful")
    parts = {
        "category_paths": _sorted_lists(links, "category_id", "category_paths", F.col("path")),
        "similar": _sorted_lists(cat["product_similar"], "similar_asin", "similar", F.col("similar_asin")),
        "reviews": _sorted_lists(cat["reviews"], "review_id", "reviews", review),
    }
    docs = cat["products"].select("product_id", "asin", "title", "group_name", "salesrank")
    for name, part in parts.items():
        docs = docs.join(part, "asin", "left").withColumn(name, F.coalesce(name, F.array()))
    return docs.select("product_id", "asin", "title", "group_name", "salesrank", *parts)


def recommend_products(
    reviews: DataFrame, products: DataFrame, similar: DataFrame, k: int = 10, rating_above: int = 3
) -> DataFrame:
    """For every customer, ``k`` products similar to those they liked and not reviewed yet.

    A customer likes a product that they rated above ``rating_above``.  Products
    that more liked ones link to come first, then the better seller, then the
    smaller ASIN.  Columns: customer_id, pos, asin, title, salesrank, n_links.

    Reviews collapse to one row per customer and product before any join, and
    only the first ``k`` suggestions of a customer and task are shuffled to the
    final ranking.
    """
    seen = (
        reviews.where(F.col("customer_id").isNotNull() & F.col("asin").isNotNull())
        .groupBy("customer_id", "asin")
        .agg(F.max("rating").alias("_best"))
    )
    edges = similar.select("asin", "similar_asin").distinct()
    linked = (
        seen.where(F.col("_best") > rating_above)
        .join(edges, "asin")
        .groupBy("customer_id", F.col("similar_asin").alias("asin"))
        .agg(F.count(F.lit(1)).alias("n_links"))
        .join(seen, ["customer_id", "asin"], "left_anti")
    )
    # One row per ASIN: that with the lowest product_id.
    first = F.min(F.struct(F.col("product_id").isNull(), "product_id", "title", "salesrank")).alias("_p")
    named = products.groupBy("asin").agg(first).select("asin", "_p.title", "_p.salesrank")
    order = [F.col("n_links").desc(), F.col("salesrank").asc_nulls_last(), F.col("asin").asc()]
    return _top_k(linked.join(named, "asin"), ["customer_id"], order, k).select(
        "customer_id", F.col("pos").cast("int").alias("pos"), "asin", "title", "salesrank", "n_links"
    )


PRODUCT_DOCUMENTS_SQL = """
WITH RECURSIVE up(linked, parent_id, path) AS (
  SELECT category_id, parent_id, [{'id': category_id, 'name': name}] FROM categories
  UNION ALL
  SELECT u.linked, c.parent_id, list_prepend({'id': c.category_id, 'name': c.name}, u.path)
  FROM up u JOIN categories c ON c.category_id = u.parent_id
),
whole AS (
  SELECT linked, path FROM up u
  WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = u.parent_id)
),
paths AS (
  SELECT l.asin, list(w.path ORDER BY w.linked) AS category_paths
  FROM product_categories l JOIN whole w ON w.linked = l.category_id GROUP BY l.asin
),
edges AS (
  SELECT asin, list(similar_asin ORDER BY similar_asin) AS similar FROM product_similar GROUP BY asin
),
opinions AS (
  SELECT asin, list({'review_date': review_date, 'customer_id': customer_id, 'rating': rating,
    'votes': votes, 'helpful': helpful} ORDER BY review_id) AS reviews
  FROM reviews GROUP BY asin
)
SELECT p.product_id, p.asin, p.title, p.group_name, p.salesrank,
  coalesce(category_paths, []) AS category_paths, coalesce(e.similar, []) AS similar,
  coalesce(o.reviews, []) AS reviews
FROM products p LEFT JOIN paths USING (asin) LEFT JOIN edges e USING (asin) LEFT JOIN opinions o USING (asin)
"""

RECOMMEND_PRODUCTS_SQL = """
WITH named AS (
  SELECT asin, title, salesrank FROM products
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY product_id, title, salesrank) = 1
),
links AS (
  SELECT r.customer_id, e.similar_asin AS asin, count(DISTINCT r.asin) AS n_links
  FROM reviews r JOIN product_similar e ON e.asin = r.asin
  WHERE r.rating > 3 AND r.customer_id IS NOT NULL
  GROUP BY r.customer_id, e.similar_asin
)
SELECT l.customer_id,
  row_number() OVER (PARTITION BY l.customer_id
    ORDER BY l.n_links DESC, n.salesrank ASC NULLS LAST, l.asin)::INT AS pos,
  l.asin, n.title, n.salesrank, l.n_links
FROM links l JOIN named n ON n.asin = l.asin
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.customer_id = l.customer_id AND r.asin = l.asin)
QUALIFY pos <= 10
"""
