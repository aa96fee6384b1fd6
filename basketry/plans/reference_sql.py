"""Reference SQL (DuckDB dialect) stating what several jobs return.

These are brute-force restatements over the raw tables registered as views
under their own names, used by the tests to check the Spark plans. Each
``*_SQL`` constant is one complete query; the ``_CTE`` pieces are the shared
cleaning steps they start from.
"""

from __future__ import annotations

# White space for trimming and token splitting: space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_WS_CLASS = "'[' || " + _WS + " || ']+'"


def _whole(col: str, lo: int, hi: int | None) -> str:
    cond = f"NOT isnan({col}) AND {col} >= {lo} AND {col} = floor({col})"
    return cond + (f" AND {col} <= {hi}" if hi is not None else "")


CLEAN_ORDERS_CTE = f"""
bo_distinct AS (SELECT DISTINCT * FROM basket_orders),
bo_judged AS (
  SELECT *, lower(trim(eval_set, {_WS})) AS es,
    CASE
      WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_id'
      WHEN coalesce(lower(trim(eval_set, {_WS})) NOT IN ('prior', 'train', 'test'), true) THEN 'bad_eval_set'
      WHEN NOT coalesce({_whole('order_number', 1, None)}, false) THEN 'bad_order_number'
      WHEN order_dow IS NOT NULL AND NOT ({_whole('order_dow', 0, 6)}) THEN 'bad_weekday'
      WHEN order_hour_of_day IS NOT NULL AND NOT ({_whole('order_hour_of_day', 0, 23)}) THEN 'bad_hour'
      WHEN days_since_prior_order IS NOT NULL AND (isnan(days_since_prior_order)
           OR days_since_prior_order < 0 OR days_since_prior_order > 30) THEN 'bad_gap'
      WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
    END AS reason
  FROM bo_distinct),
clean_orders AS (
  SELECT order_id, user_id, es AS eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order
  FROM bo_judged WHERE reason IS NULL)"""

CLEAN_LINES_CTE = CLEAN_ORDERS_CTE + """,
op_merged AS (
  SELECT order_id, product_id, min(add_to_cart_order) AS add_to_cart_order, max(reordered) AS reordered
  FROM order_products GROUP BY order_id, product_id),
clean_lines AS (
  SELECT * FROM op_merged
  WHERE order_id IN (SELECT order_id FROM clean_orders)
    AND product_id IN (SELECT product_id FROM products)
    AND add_to_cart_order >= 1 AND reordered IN (0, 1))"""

USER_PRODUCTS_CTE = CLEAN_LINES_CTE + """,
up_joined AS (SELECT l.*, o.user_id FROM clean_lines l JOIN clean_orders o USING (order_id)),
user_products AS (
  SELECT order_id, product_id, user_id, add_to_cart_order, reordered,
         reordered + 1 - CAST(add_to_cart_order AS DOUBLE)
           / max(add_to_cart_order) OVER (PARTITION BY user_id) AS weight
  FROM up_joined)"""

PRODUCT_DIM_CTE = f"""
product_dim AS (
  SELECT p.product_id,
         trim(regexp_replace(p.product_name, {_WS_CLASS}, ' ', 'g'), ' ') AS product_name,
         a.aisle_id, d.department_id,
         lower(trim(a.aisle, {_WS})) AS aisle, lower(trim(d.department, {_WS})) AS department
  FROM products p
  LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
  LEFT JOIN departments d ON d.department_id = p.department_id)"""

VALID_REQUESTS_CTE = f"""
judged_requests AS (
  SELECT *, CASE
      WHEN total IS NULL OR total < 1 THEN 'bad_total'
      WHEN order_dow IS NOT NULL AND NOT ({_whole('order_dow', 0, 6)}) THEN 'bad_weekday'
      WHEN order_hour_of_day IS NOT NULL AND NOT ({_whole('order_hour_of_day', 0, 23)}) THEN 'bad_hour'
      WHEN (order_dow IS NULL) <> (order_hour_of_day IS NULL) THEN 'partial_time'
      WHEN user_id IS NULL AND order_dow IS NULL THEN 'no_mode'
    END AS reason
  FROM requests),
valid_requests AS (SELECT * FROM judged_requests WHERE reason IS NULL)"""

LOAD_BASKET_ORDERS_SQL = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM clean_orders"

LOAD_ORDER_PRODUCTS_SQL = f"WITH {CLEAN_LINES_CTE}\nSELECT * FROM clean_lines"

LOAD_PRODUCTS_SQL = f"WITH {PRODUCT_DIM_CTE}\nSELECT * FROM product_dim"

LOAD_PRODUCT_TEXT_SQL = f"""
SELECT DISTINCT product_id, t AS text FROM (
  SELECT product_id, trim(text, {_WS}) AS t FROM product_text
  WHERE product_id IN (SELECT product_id FROM products))
WHERE t IS NOT NULL AND t <> ''"""

VALIDATE_REQUESTS_SQL = f"""WITH {VALID_REQUESTS_CTE}
SELECT request_id,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN user_id IS NOT NULL AND order_dow IS NOT NULL THEN 'both'
            WHEN user_id IS NOT NULL THEN 'user' ELSE 'time' END AS mode,
       reason IS NULL AS valid, reason
FROM judged_requests"""

BUILD_USER_PRODUCTS_SQL = f"WITH {USER_PRODUCTS_CTE}\nSELECT * FROM user_products"

FIRST_CART_POSITION_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT product_id, min(order_id) AS first_order_id,
       arg_min(add_to_cart_order, order_id) AS cart_position
FROM clean_lines GROUP BY product_id"""

ORDER_FEATURES_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_id, [coalesce(order_number, 0.0), coalesce(order_dow, 0.0),
                  coalesce(order_hour_of_day, 0.0), coalesce(days_since_prior_order, 0.0)] AS features
FROM clean_orders"""

PRODUCT_POPULARITY_SQL = f"""WITH {USER_PRODUCTS_CTE}
SELECT product_id, count(*) AS orders, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE reordered = 1) AS reorders
FROM user_products GROUP BY product_id"""

USER_FREQUENT_PRODUCTS_SQL = f"""WITH {USER_PRODUCTS_CTE},
per AS (
  SELECT u.user_id, u.product_id, count(*) AS orders,
         min(o.order_number) AS first_number,
         arg_min(u.add_to_cart_order, (o.order_number, u.add_to_cart_order)) AS first_cart
  FROM user_products u JOIN clean_orders o USING (order_id)
  GROUP BY u.user_id, u.product_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY orders DESC, first_number, first_cart, product_id) AS rank,
         max(orders) OVER (PARTITION BY user_id) AS fmax
  FROM per)
SELECT user_id, rank, product_id, orders,
       CAST((100 * (10 - rank + 1) * orders) // (11 * fmax) AS INTEGER) AS rec_percent
FROM ranked WHERE rank <= 10"""

ORDER_SEQUENCE_AUDIT_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT user_id, count(*) AS orders, max(order_number) AS max_order_number,
       min(order_number) = 1 AND max(order_number) = count(*)
         AND count(DISTINCT order_number) = count(*) AS dense,
       count(*) FILTER (WHERE eval_set IN ('train', 'test')) AS held_out,
       count(*) FILTER (WHERE eval_set IN ('train', 'test')) = 0
         OR (count(*) FILTER (WHERE eval_set IN ('train', 'test')) = 1
             AND max(order_number) FILTER (WHERE eval_set IN ('train', 'test')) = max(order_number))
         AS last_held_out,
       count(*) FILTER (WHERE order_number = 1) > 0
         AND count(*) FILTER (WHERE order_number = 1 AND days_since_prior_order IS NOT NULL) = 0
         AS first_gap_null
FROM clean_orders GROUP BY user_id"""

REORDER_FLAG_AUDIT_SQL = f"""WITH {CLEAN_LINES_CTE},
lu AS (SELECT l.*, o.user_id, o.order_number FROM clean_lines l JOIN clean_orders o USING (order_id)),
d AS (SELECT *, CASE WHEN order_number > min(order_number) OVER (PARTITION BY user_id, product_id)
                     THEN 1 ELSE 0 END AS derived FROM lu)
SELECT order_id, product_id, user_id, reordered, derived FROM d WHERE reordered <> derived"""

PURCHASE_GRAPH_VERTICES_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT 'departments/' || department_id AS vertex, 'departments' AS kind, department_id AS id FROM departments
UNION ALL SELECT 'aisles/' || aisle_id, 'aisles', aisle_id FROM aisles
UNION ALL SELECT 'products/' || product_id, 'products', product_id FROM products
UNION ALL SELECT 'users/' || user_id, 'users', user_id FROM users
UNION ALL SELECT 'orders/' || order_id, 'orders', order_id FROM clean_orders"""

PURCHASE_GRAPH_EDGES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT 'orders/' || order_id AS src, 'products/' || product_id AS dst, add_to_cart_order, reordered
FROM clean_lines"""

CATALOG_PRODUCT_TEXT_SQL = f"""WITH {PRODUCT_DIM_CTE}
SELECT product_id, concat_ws(' ', product_name, aisle, department) AS text FROM product_dim"""

MATCHING_ORDERS_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {VALID_REQUESTS_CTE}
SELECT r.request_id, o.order_id,
       coalesce(r.user_id = o.user_id, false) AS by_user,
       coalesce(r.order_dow = o.order_dow AND r.order_hour_of_day = o.order_hour_of_day, false) AS by_time
FROM valid_requests r JOIN clean_orders o
  ON r.user_id = o.user_id
  OR (r.order_dow = o.order_dow AND r.order_hour_of_day = o.order_hour_of_day)"""

PURCHASE_HISTORY_SQL = f"""WITH {USER_PRODUCTS_CTE}, {PRODUCT_DIM_CTE}, {VALID_REQUESTS_CTE}
SELECT r.request_id, u.order_id, u.product_id, p.product_name, p.department, p.aisle
FROM valid_requests r JOIN user_products u ON r.user_id = u.user_id
LEFT JOIN product_dim p ON p.product_id = u.product_id"""

RAW_ORDER_NEIGHBORS_CTE = f"""{CLEAN_ORDERS_CTE},
fv AS (
  SELECT order_id, coalesce(order_number, 0.0) AS a, coalesce(order_dow, 0.0) AS b,
         coalesce(order_hour_of_day, 0.0) AS c, coalesce(days_since_prior_order, 0.0) AS d
  FROM clean_orders),
fu AS (SELECT order_id, a, b, c, d, sqrt(a*a + b*b + c*c + d*d) AS n FROM fv WHERE a*a + b*b + c*c + d*d > 0),
pairs AS (
  SELECT x.order_id, y.order_id AS neighbor_id,
         (x.a*y.a + x.b*y.b + x.c*y.c + x.d*y.d) / (x.n * y.n) AS similarity
  FROM fu x JOIN fu y ON x.order_id <> y.order_id),
order_neighbors_raw AS (
  SELECT * FROM (
    SELECT order_id, neighbor_id, similarity,
           row_number() OVER (PARTITION BY order_id
             ORDER BY floor(similarity * 1e9 + 0.5) DESC, neighbor_id) AS rank
    FROM pairs WHERE floor(similarity * 1e9 + 0.5) > 0)
  WHERE rank <= 10)"""

ORDER_NEIGHBORS_RAW_SQL = f"""WITH {RAW_ORDER_NEIGHBORS_CTE}
SELECT order_id, rank, neighbor_id, similarity FROM order_neighbors_raw"""

SIMILAR_ORDERS_RAW_SQL = f"""WITH {RAW_ORDER_NEIGHBORS_CTE}, {VALID_REQUESTS_CTE},
matches AS (
  SELECT DISTINCT r.request_id, o.order_id FROM valid_requests r JOIN clean_orders o
    ON r.user_id = o.user_id
    OR (r.order_dow = o.order_dow AND r.order_hour_of_day = o.order_hour_of_day)),
seeds AS (
  SELECT * FROM (SELECT request_id, order_id,
                        row_number() OVER (PARTITION BY request_id ORDER BY order_id) - 1 AS s
                 FROM matches) WHERE s < 10),
cands AS (
  SELECT request_id, order_id, 7 * s AS pos FROM seeds
  UNION ALL
  SELECT s.request_id, n.neighbor_id, 7 * s.s + n.rank FROM seeds s
  JOIN order_neighbors_raw n ON n.order_id = s.order_id AND n.rank <= 6),
votes AS (SELECT request_id, order_id, count(*) AS votes, min(pos) AS pos FROM cands GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY votes DESC, pos) AS rank,
         max(votes) OVER (PARTITION BY request_id) AS fmax FROM votes)
SELECT r.request_id, r.rank, r.order_id, r.votes,
       CAST((100 * (25 - r.rank + 1) * r.votes) // (26 * r.fmax) AS INTEGER) AS rec_percent,
       o.user_id, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order
FROM ranked r JOIN clean_orders o USING (order_id) WHERE r.rank <= 25"""

TOP_PRODUCTS_PER_ORDER_FIXED_FACTORS_SQL = f"""WITH {USER_PRODUCTS_CTE},
j AS (SELECT range AS j FROM range(10)),
of AS (SELECT DISTINCT order_id FROM user_products),
pf AS (SELECT DISTINCT product_id FROM user_products),
ofv AS (SELECT order_id, j, ((order_id * (2 * j + 3) + j) % 101 + 101) % 101 - 50 AS v FROM of, j),
pfv AS (SELECT product_id, j, ((product_id * (j * j + 7) + j) % 1009 + 1009) % 1009 - 504 AS v FROM pf, j),
live AS (SELECT order_id FROM ofv GROUP BY order_id HAVING bool_or(v <> 0)),
scores AS (
  SELECT o.order_id, p.product_id, sum(o.v * p.v) AS score
  FROM ofv o JOIN pfv p USING (j) WHERE o.order_id IN (SELECT order_id FROM live)
  GROUP BY o.order_id, p.product_id)
SELECT * FROM (
  SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY score DESC, product_id) AS rank,
         product_id, CAST(score AS BIGINT) AS score
  FROM scores) WHERE rank <= 10"""

DOCUMENT_TFIDF_SQL = f"""
WITH docs AS (SELECT DISTINCT * FROM documents),
nd AS (SELECT count(DISTINCT doc_id) AS d FROM docs),
tok AS (
  SELECT doc_id, unnest(regexp_split_to_array(lower(coalesce(text, '')), {_WS_CLASS})) AS term FROM docs),
tf AS (SELECT doc_id, term, count(*) AS tf FROM tok WHERE term <> '' GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT doc_id, term, tf, tf * ln((nd.d + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df USING (term), nd"""

EMBEDDING_NEIGHBORS_SQL = """
WITH lens AS (SELECT len(embedding) AS l, count(*) AS c FROM embeddings
              WHERE embedding IS NOT NULL GROUP BY 1),
mode AS (SELECT l FROM lens ORDER BY c DESC, l DESC LIMIT 1),
ok AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = (SELECT l FROM mode)
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id, list_cosine_similarity(a.e, b.e) AS similarity
  FROM ok a JOIN ok b ON a.vec_id <> b.vec_id)
SELECT * FROM (
  SELECT vec_id, row_number() OVER (PARTITION BY vec_id
           ORDER BY floor(similarity * 1e9 + 0.5) DESC, neighbor_id) AS rank,
         neighbor_id, similarity
  FROM pairs WHERE floor(similarity * 1e9 + 0.5) > 0) WHERE rank <= 10"""

ALL: dict[str, str] = {
    "load_basket_orders": LOAD_BASKET_ORDERS_SQL,
    "load_order_products": LOAD_ORDER_PRODUCTS_SQL,
    "load_products": LOAD_PRODUCTS_SQL,
    "load_product_text": LOAD_PRODUCT_TEXT_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "build_user_products": BUILD_USER_PRODUCTS_SQL,
    "first_cart_position": FIRST_CART_POSITION_SQL,
    "order_features": ORDER_FEATURES_SQL,
    "product_popularity": PRODUCT_POPULARITY_SQL,
    "user_frequent_products": USER_FREQUENT_PRODUCTS_SQL,
    "order_sequence_audit": ORDER_SEQUENCE_AUDIT_SQL,
    "reorder_flag_audit": REORDER_FLAG_AUDIT_SQL,
    "purchase_graph_vertices": PURCHASE_GRAPH_VERTICES_SQL,
    "purchase_graph_edges": PURCHASE_GRAPH_EDGES_SQL,
    "catalog_product_text": CATALOG_PRODUCT_TEXT_SQL,
    "matching_orders": MATCHING_ORDERS_SQL,
    "purchase_history": PURCHASE_HISTORY_SQL,
    "order_neighbors_raw": ORDER_NEIGHBORS_RAW_SQL,
    "similar_orders_raw": SIMILAR_ORDERS_RAW_SQL,
    "top_products_per_order_fixed_factors": TOP_PRODUCTS_PER_ORDER_FIXED_FACTORS_SQL,
    "document_tfidf": DOCUMENT_TFIDF_SQL,
    "embedding_neighbors": EMBEDDING_NEIGHBORS_SQL,
}
