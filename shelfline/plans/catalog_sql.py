"""Reference SQL (DuckDB dialect) for the catalog checks and maintenance jobs.

Each constant is one query over the catalog tables; the jobs that write a
catalog are stated by the row counts they report.
"""

CHECK_INTEGRITY_SQL = """
WITH
pk AS (
  SELECT 'products' AS table_name, 'pk' AS rule,
    count(*) FILTER (WHERE asin IS NULL) + count(asin) - count(DISTINCT asin) AS n
  FROM products
  UNION ALL SELECT 'categories', 'pk', count(*) FILTER (WHERE category_id IS NULL)
    + count(category_id) - count(DISTINCT category_id) FROM categories
  UNION ALL SELECT 'product_categories', 'pk',
    count(*) FILTER (WHERE asin IS NULL OR category_id IS NULL)
    + count(*) FILTER (WHERE asin IS NOT NULL AND category_id IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT asin, category_id FROM product_categories
                             WHERE asin IS NOT NULL AND category_id IS NOT NULL))
    FROM product_categories
  UNION ALL SELECT 'product_similar', 'pk',
    count(*) FILTER (WHERE asin IS NULL OR similar_asin IS NULL)
    + count(*) FILTER (WHERE asin IS NOT NULL AND similar_asin IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT asin, similar_asin FROM product_similar
                             WHERE asin IS NOT NULL AND similar_asin IS NOT NULL))
    FROM product_similar
  UNION ALL SELECT 'reviews', 'pk', count(*) FILTER (WHERE review_id IS NULL)
    + count(review_id) - count(DISTINCT review_id) FROM reviews
),
fk AS (
  SELECT 'categories' AS table_name, 'fk_parent' AS rule, count(*) AS n FROM categories
    WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM categories
                                                      WHERE category_id IS NOT NULL)
  UNION ALL SELECT 'product_categories', 'fk_asin', count(*) FROM product_categories
    WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
  UNION ALL SELECT 'product_categories', 'fk_category', count(*) FROM product_categories
    WHERE category_id IS NOT NULL AND category_id NOT IN
      (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
  UNION ALL SELECT 'product_similar', 'fk_asin', count(*) FROM product_similar
    WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
  UNION ALL SELECT 'product_similar', 'fk_similar_asin', count(*) FROM product_similar
    WHERE similar_asin IS NOT NULL AND similar_asin NOT IN
      (SELECT asin FROM products WHERE asin IS NOT NULL)
  UNION ALL SELECT 'reviews', 'fk_asin', count(*) FROM reviews
    WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
),
other AS (
  SELECT 'products' AS table_name, 'nn_title' AS rule, count(*) FILTER (WHERE title IS NULL) AS n
    FROM products
  UNION ALL SELECT 'products', 'nn_group_name', count(*) FILTER (WHERE group_name IS NULL) FROM products
  UNION ALL SELECT 'categories', 'nn_name', count(*) FILTER (WHERE name IS NULL) FROM categories
  UNION ALL SELECT 'reviews', 'nn_review_date', count(*) FILTER (WHERE review_date IS NULL) FROM reviews
  UNION ALL SELECT 'products', 'len_asin', count(*) FILTER (WHERE length(asin) > 20) FROM products
  UNION ALL SELECT 'product_categories', 'len_asin', count(*) FILTER (WHERE length(asin) > 20)
    FROM product_categories
  UNION ALL SELECT 'product_similar', 'len_asin', count(*) FILTER (WHERE length(asin) > 20)
    FROM product_similar
  UNION ALL SELECT 'reviews', 'len_asin', count(*) FILTER (WHERE length(asin) > 20) FROM reviews
  UNION ALL SELECT 'product_similar', 'len_similar_asin',
    count(*) FILTER (WHERE length(similar_asin) > 20) FROM product_similar
  UNION ALL SELECT 'products', 'len_group_name', count(*) FILTER (WHERE length(group_name) > 50)
    FROM products
  UNION ALL SELECT 'reviews', 'len_customer_id', count(*) FILTER (WHERE length(customer_id) > 20)
    FROM reviews
  UNION ALL SELECT 'product_similar', 'no_self_edge',
    count(*) FILTER (WHERE asin = similar_asin) FROM product_similar
)
SELECT table_name, rule, n::BIGINT AS n_violations FROM pk
UNION ALL SELECT table_name, rule, n::BIGINT FROM fk
UNION ALL SELECT table_name, rule, n::BIGINT FROM other
"""

REPEATED_REVIEWS_SQL = """
SELECT asin, customer_id, review_date, rating, votes, helpful, count(*) AS n_rows,
  min(review_id) AS first_review_id
FROM reviews GROUP BY ALL HAVING count(*) > 1
"""

CATALOG_PRODUCT_MEASURES_SQL = """
SELECT p.asin,
  (SELECT count(*) FROM product_categories l WHERE l.asin = p.asin)::INTEGER AS n_categories,
  (SELECT count(*) FROM reviews r WHERE r.asin = p.asin)::INTEGER AS n_reviews,
  (SELECT count(*) FROM reviews r WHERE r.asin = p.asin AND r.rating <= 2)::INTEGER
    AS n_low_ratings,
  (SELECT avg(rating) FROM reviews r WHERE r.asin = p.asin)::DOUBLE AS avg_rating
FROM products p
"""

DELETE_CASCADE_PRODUCTS_SQL = """
WITH doomed AS (SELECT asin FROM products WHERE group_name = 'Software')
SELECT 'products' AS table_name, count(*) AS n_rows FROM products
  WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM doomed)
UNION ALL SELECT 'reviews', count(*) FROM reviews
  WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM doomed)
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'product_categories', count(*) FROM product_categories
  WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM doomed)
UNION ALL SELECT 'product_similar', count(*) FROM product_similar
  WHERE (asin IS NULL OR asin NOT IN (SELECT asin FROM doomed))
    AND (similar_asin IS NULL OR similar_asin NOT IN (SELECT asin FROM doomed))
"""

DELETE_CASCADE_CATEGORIES_SQL = """
WITH RECURSIVE doomed(category_id) AS (
  SELECT category_id FROM categories WHERE name = 'Recordings' AND parent_id IS NULL
  UNION
  SELECT c.category_id FROM categories c JOIN doomed d ON c.parent_id = d.category_id
)
SELECT 'categories' AS table_name, count(*) AS n_rows FROM categories
  WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM doomed)
UNION ALL SELECT 'product_categories', count(*) FROM product_categories
  WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM doomed)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'products' AS table_name, count(*) AS n_rows FROM products
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'product_categories', count(*) FROM product_categories
UNION ALL SELECT 'product_similar', count(*) FROM product_similar
"""

EXPORT_CSV_SQL = """
SELECT coalesce(product_id::VARCHAR, '') AS product_id, coalesce(asin, '') AS asin,
  coalesce(title, '') AS title, coalesce(group_name, '') AS group_name,
  coalesce(salesrank::VARCHAR, '') AS salesrank
FROM products
"""

PRODUCT_REVIEW_MEASURES_SQL = """
SELECT asin, count(*) AS n_reviews, count(*) FILTER (WHERE rating <= 2) AS n_low_ratings,
  avg(rating)::DOUBLE AS avg_rating
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
"""

TOP_REVIEWERS_BY_GROUP_APPROX_SQL = """
SELECT group_name, customer_id, n_reviews::DOUBLE AS approx_reviews FROM (
  SELECT group_name, customer_id, n_reviews, row_number() OVER (PARTITION BY group_name
    ORDER BY n_reviews DESC, customer_id ASC NULLS LAST) AS pos
  FROM (SELECT p.group_name, r.customer_id, count(*) AS n_reviews
        FROM reviews r JOIN products p USING (asin) GROUP BY p.group_name, r.customer_id))
WHERE pos <= 10
"""

COMPACT_STREAM_CHANGES_SQL = """
SELECT asin, n_reviews, n_low_ratings, avg_rating
FROM (SELECT * FROM measure_changes
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY change_id DESC) = 1)
WHERE NOT removed
"""
