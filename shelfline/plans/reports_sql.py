"""Reference SQL (DuckDB dialect) for the catalog reports, used as their tests.

Each constant is one query over the catalog tables products, reviews,
categories, product_categories and product_similar.  Means truncated to two
decimals use integer arithmetic (``//``) so no rounding can leak in.
"""

EXTREME_REVIEWS_SQL = """
WITH r AS (SELECT review_id, asin, customer_id, review_date, rating, votes, helpful
           FROM reviews WHERE asin IS NOT NULL),
top AS (
  SELECT *, 'top' AS side, row_number() OVER (PARTITION BY asin
    ORDER BY rating DESC NULLS FIRST, helpful DESC NULLS FIRST, review_id) AS pos FROM r),
bottom AS (
  SELECT *, 'bottom' AS side, row_number() OVER (PARTITION BY asin
    ORDER BY rating ASC NULLS LAST, helpful DESC NULLS FIRST, review_id) AS pos FROM r)
SELECT review_id, asin, customer_id, review_date, rating, votes, helpful, side,
  pos::INTEGER AS pos FROM top WHERE pos <= 5
UNION ALL
SELECT review_id, asin, customer_id, review_date, rating, votes, helpful, side,
  pos::INTEGER AS pos FROM bottom WHERE pos <= 5
"""

BETTER_SELLING_SIMILAR_SQL = """
SELECT e.asin, e.similar_asin, t.title, t.salesrank
FROM product_similar e
JOIN products s ON s.asin = e.asin
JOIN products t ON t.asin = e.similar_asin
WHERE s.salesrank IS NOT NULL AND t.salesrank IS NOT NULL AND t.salesrank < s.salesrank
"""

RATING_EVOLUTION_SQL = """
WITH p AS (SELECT DISTINCT asin, review_date, rating FROM reviews WHERE asin IS NOT NULL),
w AS (
  SELECT *, sum(rating) OVER o AS s, count(rating) OVER o AS c FROM p
  WINDOW o AS (PARTITION BY asin ORDER BY review_date, rating ASC NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT asin, review_date, rating,
  CASE WHEN c > 0 THEN ((100 * s::HUGEINT) // c)::DECIMAL(18,0) / 100 END::DECIMAL(18,2)
    AS running_avg
FROM w
"""

RATING_EVOLUTION_ALL_REVIEWS_SQL = """
WITH w AS (
  SELECT *, sum(rating) OVER o AS s, count(rating) OVER o AS c FROM reviews
  WHERE asin IS NOT NULL
  WINDOW o AS (PARTITION BY asin ORDER BY review_date, rating ASC NULLS LAST, review_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT review_id, asin, review_date,
  CASE WHEN c > 0 THEN ((100 * s::HUGEINT) // c)::DECIMAL(18,0) / 100 END::DECIMAL(18,2)
    AS running_avg
FROM w
"""

TOP_SELLERS_BY_GROUP_SQL = """
SELECT group_name, asin, title, salesrank FROM (
  SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY salesrank, asin) AS pos
  FROM products WHERE salesrank > 0)
WHERE pos <= 10
"""

MOST_HELPFUL_PRODUCTS_SQL = """
WITH m AS (
  SELECT asin, avg(helpful::DOUBLE / votes) AS avg_helpfulness FROM reviews
  WHERE votes > 0 GROUP BY asin)
SELECT m.asin, p.title, m.avg_helpfulness FROM m JOIN products p USING (asin)
ORDER BY round(m.avg_helpfulness, 9) DESC NULLS LAST, m.asin
LIMIT 10
"""

CATEGORY_ANCESTORS_SQL = """
WITH RECURSIVE walk(category_id, ancestor_id, depth) AS (
  SELECT category_id, category_id, 0 FROM categories
  UNION ALL
  SELECT w.category_id, c.parent_id, w.depth + 1
  FROM walk w JOIN categories c ON c.category_id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL
    AND c.parent_id IN (SELECT category_id FROM categories)
)
SELECT category_id, ancestor_id, depth::INTEGER AS depth FROM walk
"""

PRODUCT_CATEGORY_CLOSURE_SQL = """
WITH RECURSIVE walk(asin, category_id) AS (
  SELECT asin, category_id FROM product_categories
  UNION ALL
  SELECT w.asin, c.parent_id
  FROM walk w JOIN categories c ON c.category_id = w.category_id
  WHERE c.parent_id IS NOT NULL
    AND c.parent_id IN (SELECT category_id FROM categories)
)
SELECT asin, category_id, count(*) AS routes FROM walk GROUP BY asin, category_id
"""

POSITIVE_HELPFULNESS_SQL = """
SELECT asin, count(*) AS n_reviews, coalesce(sum(helpful), 0)::BIGINT AS sum_helpful,
  sum(helpful)::DOUBLE / count(helpful) AS avg_helpful
FROM reviews WHERE rating > 3 AND asin IS NOT NULL GROUP BY asin
"""

# Per-product means are scaled by 10^18 and floored (HUGEINT); the category
# mean of those is compared against the two-decimal boundary with a 10^-12
# guard, the same rule the Spark job applies.
MOST_HELPFUL_CATEGORIES_SQL = """
WITH RECURSIVE walk(asin, category_id) AS (
  SELECT asin, category_id FROM product_categories
  UNION ALL
  SELECT w.asin, c.parent_id
  FROM walk w JOIN categories c ON c.category_id = w.category_id
  WHERE c.parent_id IS NOT NULL
    AND c.parent_id IN (SELECT category_id FROM categories)
),
pp AS (
  SELECT asin, sum(helpful)::HUGEINT AS s, count(helpful)::HUGEINT AS c FROM reviews
  WHERE rating > 3 AND asin IS NOT NULL GROUP BY asin HAVING count(helpful) > 0
),
scaled AS (
  SELECT asin, (s * 1000000000000000000::HUGEINT) // c AS m FROM pp
),
per_cat AS (
  SELECT w.category_id, sum(m)::HUGEINT AS total, count(*)::HUGEINT AS n
  FROM walk w JOIN scaled USING (asin) GROUP BY w.category_id
),
trunc AS (
  SELECT category_id,
    ((total // n + 1000000::HUGEINT) // 10000000000000000::HUGEINT)::DECIMAL(18,0) / 100
      AS avg_helpful
  FROM per_cat
)
SELECT t.category_id, c.name AS category, t.avg_helpful::DECIMAL(18,2) AS avg_helpful
FROM trunc t LEFT JOIN categories c USING (category_id)
ORDER BY t.avg_helpful DESC, t.category_id
LIMIT 5
"""

TOP_REVIEWERS_BY_GROUP_SQL = """
SELECT group_name, customer_id, n_reviews FROM (
  SELECT group_name, customer_id, n_reviews, row_number() OVER (PARTITION BY group_name
    ORDER BY n_reviews DESC, customer_id ASC NULLS LAST) AS pos
  FROM (SELECT p.group_name, r.customer_id, count(*) AS n_reviews
        FROM reviews r JOIN products p USING (asin) GROUP BY p.group_name, r.customer_id))
WHERE pos <= 10
"""

_BUSIEST = (
    "(SELECT asin FROM reviews WHERE asin IS NOT NULL GROUP BY asin "
    "ORDER BY count(*) DESC, asin LIMIT 1)"
)

RUN_REPORTS_SQL = f"""
SELECT 'result_query1' AS report, count(*) AS n_rows FROM ({EXTREME_REVIEWS_SQL}) q
  WHERE asin = {_BUSIEST}
UNION ALL SELECT 'result_query2', count(*) FROM ({BETTER_SELLING_SIMILAR_SQL}) q
  WHERE asin = {_BUSIEST}
UNION ALL SELECT 'result_query3', count(*) FROM ({RATING_EVOLUTION_SQL}) q
  WHERE asin = {_BUSIEST}
UNION ALL SELECT 'result_query4', count(*) FROM ({TOP_SELLERS_BY_GROUP_SQL}) q
UNION ALL SELECT 'result_query5', count(*) FROM ({MOST_HELPFUL_PRODUCTS_SQL}) q
UNION ALL SELECT 'result_query6', count(*) FROM ({MOST_HELPFUL_CATEGORIES_SQL}) q
UNION ALL SELECT 'result_query7', count(*) FROM ({TOP_REVIEWERS_BY_GROUP_SQL}) q
"""
