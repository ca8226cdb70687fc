"""Reference SQL (DuckDB dialect) for the ingest jobs, used as their tests.

These statements say what each ingest job returns in the most direct way a
single-node engine allows: a per-file running window assigns lines to records
and plain ``row_number`` windows number them.  The Spark jobs compute the same
results without any single-file or single-partition window.  Each constant is
one complete query over the table ``meta_lines``.
"""

from __future__ import annotations

# Python's white space, as an RE2 character class and as a trim set.
_WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_WS_TRIM = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)"
    "||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)"
    "||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)"
    "||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)

# Latin-1: every byte is the character with that code point.
_LATIN1 = (
    "array_to_string(list_transform(range(octet_length(line)), "
    "lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '')"
)
_UTF8 = "decode(line)"


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS_TRIM})"


def _tokens(expr: str) -> str:
    return (
        f"(CASE WHEN {expr} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({expr}, '{_WS_CLASS}+') END)"
    )


def _int(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+$') "
        f"THEN TRY_CAST({expr} AS INTEGER) END)"
    )


def _lines_cte(decode: str) -> str:
    return f"""
decoded AS (
  SELECT line_id, file_name, {_strip(decode)} AS text FROM meta_lines
),
labelled AS (
  SELECT *, CASE
    WHEN starts_with(text, 'Id:') THEN 'id'
    WHEN starts_with(text, 'ASIN:') THEN 'asin'
    WHEN starts_with(text, 'title:') THEN 'title'
    WHEN starts_with(text, 'group:') THEN 'group'
    WHEN starts_with(text, 'salesrank:') THEN 'salesrank'
    WHEN starts_with(text, 'similar:') THEN 'similar'
    WHEN starts_with(text, '|') THEN 'path'
    WHEN regexp_matches(text, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN 'review'
    WHEN contains(text, 'discontinued product') THEN 'discontinued'
    ELSE 'other' END AS kind,
    {_tokens('text')} AS toks
  FROM decoded
),
lines AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN kind = 'id' THEN line_id END)
      OVER (PARTITION BY file_name ORDER BY line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_line_id
    FROM labelled)
  WHERE record_line_id IS NOT NULL
),
records AS (
  SELECT record_line_id,
    arg_max_null(toks[2], line_id) FILTER (WHERE kind = 'id') AS source_id,
    bool_or(kind = 'discontinued') AS discontinued,
    arg_max_null(toks[2], line_id) FILTER (WHERE kind = 'asin') AS asin,
    arg_max_null({_strip("substr(text, strpos(text, ':') + 1)")}, line_id)
      FILTER (WHERE kind = 'title') AS title,
    arg_max_null({_strip("substr(text, strpos(text, ':') + 1)")}, line_id)
      FILTER (WHERE kind = 'group') AS group_name,
    arg_max_null(CASE WHEN regexp_matches({_strip("substr(text, strpos(text, ':') + 1)")}, '^[0-9]+$')
      THEN TRY_CAST({_strip("substr(text, strpos(text, ':') + 1)")} AS INTEGER) END, line_id)
      FILTER (WHERE kind = 'salesrank') AS salesrank,
    arg_max_null(toks[3:], line_id) FILTER (WHERE kind = 'similar') AS "similar",
    count(*) FILTER (WHERE kind = 'path') AS n_paths,
    bool_or(kind = 'title') AS has_title,
    bool_or(kind = 'group') AS has_group
  FROM lines GROUP BY record_line_id
),
kept AS (SELECT * FROM records WHERE NOT discontinued),
reviews AS (
  SELECT l.line_id, l.record_line_id, k.asin,
    CASE WHEN year(try_strptime(l.toks[1], '%Y-%m-%d')) >= 1
      THEN try_strptime(l.toks[1], '%Y-%m-%d')::DATE END AS review_date,
    l.toks[3] AS customer_id,
    {_int('l.toks[5]')} AS rating,
    {_int('l.toks[7]')} AS votes,
    {_int('l.toks[9]')} AS helpful,
    len(l.toks) AS n_tokens, l.toks AS toks
  FROM lines l JOIN kept k USING (record_line_id)
  WHERE l.kind = 'review'
),
paths AS (
  SELECT l.line_id, l.record_line_id, k.asin,
    row_number() OVER (PARTITION BY l.record_line_id ORDER BY l.line_id) AS path_pos,
    list_transform(
      list_filter(
        list_filter(list_transform(string_split(l.text, '|'), lambda s: {_strip('s')}), lambda s: s <> ''),
        lambda s: regexp_matches(s, '(?s)^(.+)\\[([0-9]+)\\]')),
      lambda s: {{'id': TRY_CAST(regexp_extract(s, '(?s)^(.+)\\[([0-9]+)\\]', 2) AS INTEGER),
            'name': {_strip("regexp_extract(s, '(?s)^(.+)\\[([0-9]+)\\]', 1)")}}}) AS nodes
  FROM lines l JOIN kept k USING (record_line_id)
  WHERE l.kind = 'path'
),
nodes AS (
  SELECT record_line_id, asin, path_pos, node_pos, nodes[node_pos].id AS category_id,
    nodes[node_pos].name AS name
  FROM (SELECT *, unnest(range(1, len(nodes) + 1)) AS node_pos FROM paths)
),
edges AS (
  SELECT *,
    lag(category_id) OVER (PARTITION BY record_line_id ORDER BY path_pos, node_pos) AS parent_id,
    lag(category_id) OVER (PARTITION BY record_line_id, path_pos ORDER BY node_pos) AS path_parent_id
  FROM nodes
),
summary AS (
  SELECT k.record_line_id, k.asin, k.n_paths::INTEGER AS n_categories,
    count(r.line_id)::INTEGER AS n_reviews,
    count(*) FILTER (WHERE r.rating <= 2)::INTEGER AS n_low_ratings,
    avg(r.rating)::DOUBLE AS avg_rating
  FROM kept k LEFT JOIN reviews r USING (record_line_id)
  GROUP BY k.record_line_id, k.asin, k.n_paths
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY record_line_id) AS product_id FROM kept
),
products AS (
  SELECT arg_min(product_id, record_line_id) AS product_id, asin,
    arg_min(record_line_id, record_line_id) AS first_record_line_id
  FROM numbered WHERE asin IS NOT NULL GROUP BY asin
),
kept_asins AS (SELECT DISTINCT asin FROM kept WHERE asin IS NOT NULL),
mentions AS (
  SELECT asin, unnest(coalesce("similar", []::VARCHAR[])) AS similar_asin FROM kept
)
"""


def dump_query(body: str, decode: str = _LATIN1) -> str:
    """A query over the dump's parsed views (lines, kept, reviews, paths, edges...)."""
    return "WITH " + _lines_cte(decode).strip() + "\n" + body.strip() + "\n"


_query = dump_query


READ_RECORDS_SQL = _query("""
SELECT record_line_id, max(file_name) AS file_name,
  arg_max_null(toks[2], line_id) FILTER (WHERE kind = 'id') AS source_id,
  list(text ORDER BY line_id) AS lines
FROM lines GROUP BY record_line_id
""")

DROP_DISCONTINUED_SQL = _query("SELECT record_line_id, asin FROM kept")

EXTRACT_ATTRIBUTES_SQL = _query(
    "SELECT record_line_id, source_id, asin, title, group_name, salesrank FROM kept"
)

EXTRACT_ATTRIBUTES_UTF8_SQL = _query(
    "SELECT record_line_id, source_id, asin, title, group_name, salesrank FROM kept",
    decode=_UTF8,
)

EXTRACT_SIMILAR_SQL = _query(
    """SELECT record_line_id, asin, coalesce("similar", []::VARCHAR[]) AS "similar" FROM kept"""
)

EXTRACT_CATEGORY_PATHS_SQL = _query("""
SELECT record_line_id, asin, path_pos::INTEGER AS path_pos, node_pos::INTEGER AS node_pos,
  category_id, name FROM nodes
""")

EXTRACT_REVIEWS_SQL = _query("""
SELECT line_id, record_line_id, asin, review_date, customer_id, rating, votes, helpful
FROM reviews
""")

SUMMARIZE_PRODUCTS_SQL = _query("SELECT * FROM summary")

ASSIGN_PRODUCT_IDS_SQL = _query("SELECT record_line_id, asin, product_id FROM numbered")

DEDUPE_PRODUCTS_SQL = _query("""
SELECT p.product_id, p.asin, k.title, k.group_name, k.salesrank,
  s.n_categories, s.n_reviews, s.n_low_ratings, s.avg_rating
FROM products p
JOIN kept k ON k.record_line_id = p.first_record_line_id
JOIN summary s ON s.record_line_id = p.first_record_line_id
""")

FLATTEN_REVIEWS_SQL = _query("""
SELECT row_number() OVER (ORDER BY line_id) AS review_id, asin, customer_id, review_date,
  rating, votes, helpful
FROM reviews
""")

CATEGORY_EDGES_SQL = _query("""
SELECT record_line_id, path_pos::INTEGER AS path_pos, node_pos::INTEGER AS node_pos,
  category_id, name, parent_id FROM edges
""")

CATEGORY_EDGES_UNCHAINED_SQL = _query("""
SELECT record_line_id, path_pos::INTEGER AS path_pos, node_pos::INTEGER AS node_pos,
  category_id, name, path_parent_id AS parent_id FROM edges
""")

DEDUPE_CATEGORIES_SQL = _query("""
SELECT category_id,
  arg_min(name, (record_line_id, path_pos, node_pos)) AS name,
  arg_min_null(parent_id, (record_line_id, path_pos, node_pos)) AS parent_id
FROM edges GROUP BY category_id
""")

LINK_PRODUCT_CATEGORIES_SQL = _query("""
SELECT DISTINCT asin, nodes[len(nodes)].id AS category_id FROM paths WHERE len(nodes) > 0
""")

LINK_SIMILAR_PRODUCTS_SQL = _query("""
SELECT DISTINCT m.asin, m.similar_asin FROM mentions m
WHERE m.similar_asin IN (SELECT asin FROM kept_asins)
""")

DUPLICATE_ASIN_RECORDS_SQL = _query("""
SELECT k.asin, count(*) AS n_records, min(k.record_line_id) AS first_record_line_id,
  sum(CASE WHEN k.record_line_id <> p.first_record_line_id THEN s.n_reviews ELSE 0 END)::BIGINT
    AS later_reviews
FROM kept k JOIN products p USING (asin) JOIN summary s USING (record_line_id)
GROUP BY k.asin HAVING count(*) > 1
""")

DANGLING_SIMILAR_EDGES_SQL = _query("""
SELECT asin, similar_asin, count(*) AS n_mentions FROM mentions
WHERE similar_asin NOT IN (SELECT asin FROM kept_asins)
GROUP BY asin, similar_asin
""")

CATEGORY_CONFLICTS_SQL = _query("""
SELECT category_id, count(DISTINCT name) AS n_names,
  (count(DISTINCT parent_id) + max(CASE WHEN parent_id IS NULL THEN 1 ELSE 0 END)) AS n_parents,
  arg_min(name, (record_line_id, path_pos, node_pos)) AS kept_name,
  arg_min_null(parent_id, (record_line_id, path_pos, node_pos)) AS kept_parent_id
FROM edges GROUP BY category_id
HAVING count(DISTINCT name) > 1
  OR count(DISTINCT parent_id) + max(CASE WHEN parent_id IS NULL THEN 1 ELSE 0 END) > 1
""")

FIND_BAD_RECORDS_SQL = _query("""
SELECT DISTINCT record_line_id, asin, rule FROM (
  SELECT record_line_id, asin, 'review_short' AS rule FROM reviews WHERE n_tokens < 9
  UNION ALL
  SELECT record_line_id, asin, 'review_number' FROM reviews
  WHERE (n_tokens >= 5 AND rating IS NULL) OR (n_tokens >= 7 AND votes IS NULL)
     OR (n_tokens >= 9 AND helpful IS NULL)
  UNION ALL
  SELECT record_line_id, asin, 'review_date' FROM reviews WHERE review_date IS NULL
  UNION ALL
  SELECT record_line_id, asin, 'empty_path' FROM paths WHERE len(nodes) = 0
  UNION ALL
  SELECT record_line_id, asin, 'no_title' FROM kept WHERE NOT has_title
  UNION ALL
  SELECT record_line_id, asin, 'no_group' FROM kept WHERE NOT has_group
  UNION ALL
  SELECT record_line_id, asin, 'self_edge' FROM kept WHERE list_contains("similar", asin)
  UNION ALL
  SELECT record_line_id, asin, 'long_key' FROM kept
  WHERE length(asin) > 20 OR length(group_name) > 50
  UNION ALL
  SELECT record_line_id, asin, 'long_key' FROM reviews WHERE length(customer_id) > 20
)
""")

DUMP_CATALOG_CHANGES_SQL = _query("""
SELECT p.asin, CASE
    WHEN c.asin IS NULL THEN 'new'
    WHEN k.title IS NOT DISTINCT FROM c.title AND k.group_name IS NOT DISTINCT FROM c.group_name
      AND k.salesrank IS NOT DISTINCT FROM c.salesrank THEN 'same'
    ELSE 'changed' END AS status
FROM products p
JOIN kept k ON k.record_line_id = p.first_record_line_id
LEFT JOIN main.products c ON c.asin = p.asin
""")

LOAD_CATALOG_SQL = _query("""
SELECT 'products' AS table_name, count(*) AS n_rows FROM products
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'categories', count(DISTINCT category_id) FROM edges
UNION ALL SELECT 'product_categories', count(*) FROM
  (SELECT DISTINCT asin, nodes[len(nodes)].id FROM paths WHERE len(nodes) > 0)
UNION ALL SELECT 'product_similar', count(*) FROM
  (SELECT DISTINCT asin, similar_asin FROM mentions
   WHERE similar_asin IN (SELECT asin FROM kept_asins))
UNION ALL SELECT 'records', count(*) FROM kept
""")

PARSE_NESTED_RECORDS_SQL = _query("""
SELECT k.record_line_id, k.source_id, k.asin, k.title, k.group_name, k.salesrank,
  coalesce(k."similar", []::VARCHAR[]) AS "similar",
  coalesce((SELECT list(p.nodes ORDER BY p.path_pos) FROM paths p
            WHERE p.record_line_id = k.record_line_id), []) AS category_paths,
  coalesce((SELECT list({'review_date': r.review_date, 'customer_id': r.customer_id,
                         'rating': r.rating, 'votes': r.votes, 'helpful': r.helpful}
                        ORDER BY r.line_id)
            FROM reviews r WHERE r.record_line_id = k.record_line_id), []) AS reviews
FROM kept k
""")
