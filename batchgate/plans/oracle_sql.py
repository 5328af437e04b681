"""DuckDB statements that state what the validation, check and audit jobs return.

They run over the delivered tables registered as views under their own names
(deliveries, user_rows, product_rows, order_rows) and are used by the test
suite to cross-check the Spark jobs. Each is named for the job it states.
"""

from __future__ import annotations

# Parsed cells of every line, by the delivered-cell rules.
_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_PRICE = (
    "CASE WHEN {c} IN ('NaN') THEN 'NaN'::DOUBLE "
    "WHEN {c} IN ('Inf', 'Infinity', '+Infinity') THEN 'Infinity'::DOUBLE "
    "WHEN {c} IN ('-Inf', '-Infinity') THEN '-Infinity'::DOUBLE "
    "WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({c} AS DOUBLE) END"
)
_EMAIL_OK = "coalesce(regexp_full_match(email, '[^@ \\t\\n\\x0B\\f\\r]+@[^@ \\t\\n\\x0B\\f\\r]+\\.[^@ \\t\\n\\x0B\\f\\r]+'), false)"
_MONEY = "TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12,2))"

_CTES = f"""
WITH pu AS (
  SELECT {_INT.format(c='id')} AS id, name, email, batch_id, line_no FROM user_rows
), pp AS (
  SELECT {_INT.format(c='id')} AS id, name, {_PRICE.format(c='price')} AS price, batch_id, line_no FROM product_rows
), po AS (
  SELECT {_INT.format(c='id')} AS id, {_INT.format(c='user_id')} AS user_id,
         {_INT.format(c='product_id')} AS product_id, {_INT.format(c='quantity')} AS quantity, batch_id, line_no
  FROM order_rows
), uc AS (SELECT * FROM pu WHERE id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL
), pc AS (SELECT * FROM pp WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
), oc AS (SELECT * FROM po WHERE id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
), uv AS (SELECT * FROM uc WHERE {_EMAIL_OK}
), ui AS (SELECT * FROM uc WHERE NOT {_EMAIL_OK}
), pv AS (SELECT * FROM pc WHERE price > 0
), pi AS (SELECT * FROM pc WHERE NOT price > 0
), omq AS (SELECT * FROM oc WHERE quantity >= 1
), ot AS (
  SELECT o.*,
         EXISTS (SELECT 1 FROM uv WHERE uv.batch_id = o.batch_id AND uv.id = o.user_id) AS has_user,
         EXISTS (SELECT 1 FROM pv WHERE pv.batch_id = o.batch_id AND pv.id = o.product_id) AS has_product
  FROM omq o
)
"""

_ORDER_COLS = "id, user_id, product_id, quantity, batch_id, line_no"

USERS_COMPLETE_SQL = _CTES + "SELECT id, name, email, batch_id, line_no FROM uc"
PRODUCTS_COMPLETE_SQL = _CTES + "SELECT id, name, price, batch_id, line_no FROM pc"
ORDERS_COMPLETE_SQL = _CTES + f"SELECT {_ORDER_COLS} FROM oc"
USERS_VALID_SQL = _CTES + "SELECT id, name, email, batch_id, line_no FROM uv"
USERS_INVALID_SQL = _CTES + "SELECT id, name, email, batch_id, line_no FROM ui"
PRODUCTS_VALID_SQL = _CTES + "SELECT id, name, price, batch_id, line_no FROM pv"
PRODUCTS_INVALID_SQL = _CTES + "SELECT id, name, price, batch_id, line_no FROM pi"
ORDERS_MIN_QUANTITY_SQL = _CTES + f"SELECT {_ORDER_COLS} FROM omq"
ORDERS_WITH_KNOWN_USER_SQL = _CTES + f"SELECT {_ORDER_COLS} FROM ot WHERE has_user"
ORDERS_WITH_KNOWN_PRODUCT_SQL = _CTES + f"SELECT {_ORDER_COLS} FROM ot WHERE has_product"
ORDERS_VALID_SQL = _CTES + f"SELECT {_ORDER_COLS} FROM ot WHERE has_user AND has_product"
ORDERS_INVALID_SQL = _CTES + f"SELECT {_ORDER_COLS} FROM ot WHERE NOT (has_user AND has_product)"

PRICE_TO_DECIMAL_SQL = _CTES + f"SELECT id, batch_id, line_no, price, {_MONEY} AS price_decimal FROM pc"

INPUT_COUNTS_SQL = _CTES + """
SELECT 'users' AS table_name, batch_id, count(*) AS n_lines,
       count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL) AS n_complete
FROM pu GROUP BY batch_id
UNION ALL
SELECT 'products', batch_id, count(*),
       count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL)
FROM pp GROUP BY batch_id
UNION ALL
SELECT 'orders', batch_id, count(*),
       count(*) FILTER (WHERE id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL)
FROM po GROUP BY batch_id
"""

_VERDICTS = _CTES + f"""
, verdicts AS (
  SELECT 'users' AS table_name, batch_id, line_no,
         CASE WHEN id IS NULL OR name IS NULL OR email IS NULL THEN 'incomplete'
              WHEN NOT {_EMAIL_OK} THEN 'bad_email' ELSE 'valid' END AS verdict
  FROM pu
  UNION ALL
  SELECT 'products', batch_id, line_no,
         CASE WHEN id IS NULL OR name IS NULL OR price IS NULL THEN 'incomplete'
              WHEN NOT price > 0 THEN 'bad_price' ELSE 'valid' END
  FROM pp
  UNION ALL
  SELECT 'orders', batch_id, line_no,
         CASE WHEN id IS NULL OR user_id IS NULL OR product_id IS NULL OR quantity IS NULL THEN 'incomplete'
              ELSE 'bad_quantity' END
  FROM po WHERE id IS NULL OR user_id IS NULL OR product_id IS NULL OR quantity IS NULL OR quantity < 1
  UNION ALL
  SELECT 'orders', batch_id, line_no,
         CASE WHEN NOT has_user THEN 'unknown_user' WHEN NOT has_product THEN 'unknown_product' ELSE 'valid' END
  FROM ot
)
"""

ROW_VERDICTS_SQL = _VERDICTS + "SELECT table_name, batch_id, line_no, verdict FROM verdicts"

VALIDATION_COUNTS_SQL = _VERDICTS + """
SELECT table_name, batch_id,
       count(*) FILTER (WHERE verdict = 'valid') AS n_valid,
       count(*) FILTER (WHERE verdict IN ('bad_email', 'bad_price', 'unknown_user', 'unknown_product')) AS n_invalid
FROM verdicts GROUP BY table_name, batch_id
"""

_OV = ", ov AS (SELECT * FROM ot WHERE has_user AND has_product)\n"

CHECK_PRIMARY_KEY_SQL = _CTES + _OV + """
SELECT 'users' AS table_name, 'primary_key' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS n_rows
FROM uv GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'products', 'primary_key', CAST(id AS VARCHAR), count(*) FROM pv GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'orders', 'primary_key', CAST(id AS VARCHAR), count(*) FROM ov GROUP BY id HAVING count(*) >= 2
"""

CHECK_UNIQUE_EMAIL_SQL = _CTES + """
SELECT 'users' AS table_name, 'email_unique' AS constraint_name, email AS row_key, count(*) AS n_rows
FROM uv GROUP BY email HAVING count(*) >= 2
"""

CHECK_NOT_NULL_SQL = _CTES + """
SELECT table_name, 'not_null' AS constraint_name, CAST(batch_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS row_key,
       count(*) AS n_rows
FROM (
  SELECT 'users' AS table_name, batch_id, line_no FROM pu WHERE id IS NULL OR name IS NULL OR email IS NULL
  UNION ALL
  SELECT 'products', batch_id, line_no FROM pp WHERE id IS NULL OR name IS NULL OR price IS NULL
  UNION ALL
  SELECT 'orders', batch_id, line_no FROM po
  WHERE id IS NULL OR user_id IS NULL OR product_id IS NULL OR quantity IS NULL
) GROUP BY table_name, batch_id, line_no
"""

CHECK_LENGTH_SQL = _CTES + """
SELECT 'users' AS table_name, 'length_255' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS n_rows
FROM uv WHERE length(rtrim(name, ' ')) > 255 OR length(rtrim(email, ' ')) > 255 GROUP BY id
UNION ALL
SELECT 'products', 'length_255', CAST(id AS VARCHAR), count(*)
FROM pv WHERE length(rtrim(name, ' ')) > 255 GROUP BY id
"""

CHECK_NUMERIC_FIT_SQL = _CTES + f"""
SELECT 'products' AS table_name, 'numeric_fit' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS n_rows
FROM pv WHERE isnan(price) OR isinf(price) OR {_MONEY} IS NULL GROUP BY id
"""

CHECK_PREDICATE_SQL = _CTES + f"""
SELECT 'products' AS table_name, 'price_positive' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS n_rows
FROM pv WHERE NOT (isnan(price) OR isinf(price)) AND {_MONEY} <= 0 GROUP BY id
UNION ALL
SELECT 'orders', 'quantity_non_negative', CAST(id AS VARCHAR), count(*) FROM oc WHERE quantity < 1 GROUP BY id
"""

CHECK_FOREIGN_KEY_SQL = _CTES + """
SELECT 'orders' AS table_name, 'user_fk' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS n_rows
FROM omq WHERE user_id NOT IN (SELECT id FROM uv) GROUP BY id
UNION ALL
SELECT 'orders', 'product_fk', CAST(id AS VARCHAR), count(*)
FROM omq WHERE product_id NOT IN (SELECT id FROM pv) GROUP BY id
"""

LATE_DELIVERIES_SQL = """
SELECT batch_id, origin, sent_at, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
       CASE WHEN received_at < sent_at THEN 'skewed' ELSE 'late' END AS kind
FROM deliveries
WHERE sent_at IS NOT NULL
  AND (received_at < sent_at OR epoch_us(received_at) - epoch_us(sent_at) > 24 * 3600 * 1000000::BIGINT)
"""

REDELIVERED_ROWS_SQL = """
SELECT table_name, batch_id, count(*) AS n_repeated_lines, sum(n - 1)::BIGINT AS n_extra_rows,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM (
  SELECT 'users' AS table_name, batch_id, line_no, count(*) AS n FROM user_rows GROUP BY batch_id, line_no
  UNION ALL
  SELECT 'products', batch_id, line_no, count(*) FROM product_rows GROUP BY batch_id, line_no
  UNION ALL
  SELECT 'orders', batch_id, line_no, count(*) FROM order_rows GROUP BY batch_id, line_no
) WHERE n > 1
GROUP BY table_name, batch_id
"""

DEDUPE_REDELIVERED_ROWS_SQL = "SELECT DISTINCT id, user_id, product_id, quantity, batch_id, line_no FROM order_rows"

APPROX_TOP_BUYERS_SQL = """
SELECT user_id, count(*) AS n_lines FROM order_rows
WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 0.01 * (SELECT count(*) FROM order_rows)
"""

UPSERT_USERS_LATEST_SQL = _CTES + """
SELECT id, arg_max(name, k) AS name, arg_max(email, k) AS email,
       arg_max(batch_id, k) AS batch_id, arg_max(line_no, k) AS line_no
FROM (
  SELECT uv.*, (d.received_at, d.batch_id, uv.line_no) AS k
  FROM uv JOIN deliveries d USING (batch_id)
) GROUP BY id
"""

ORDERS_PARENT_IN_OTHER_BATCH_SQL = _CTES + """
, pos AS (SELECT batch_id, received_at FROM deliveries)
, inv AS (SELECT ot.*, p.received_at FROM ot JOIN pos p USING (batch_id) WHERE NOT (has_user AND has_product))
, up AS (SELECT id AS parent_id, arg_min(batch_id, (received_at, batch_id)) AS parent_batch_id,
                min((received_at, batch_id)) AS ppos
         FROM (SELECT DISTINCT uv.id, uv.batch_id, p.received_at FROM uv JOIN pos p USING (batch_id)) GROUP BY id)
, pp2 AS (SELECT id AS parent_id, arg_min(batch_id, (received_at, batch_id)) AS parent_batch_id,
                 min((received_at, batch_id)) AS ppos
          FROM (SELECT DISTINCT pv.id, pv.batch_id, p.received_at FROM pv JOIN pos p USING (batch_id)) GROUP BY id)
SELECT i.batch_id, i.line_no, i.id, 'user' AS kind, up.parent_id, up.parent_batch_id,
       up.ppos > (i.received_at, i.batch_id) AS arrived_later
FROM inv i JOIN up ON up.parent_id = i.user_id WHERE NOT i.has_user
UNION ALL
SELECT i.batch_id, i.line_no, i.id, 'product', pp2.parent_id, pp2.parent_batch_id,
       pp2.ppos > (i.received_at, i.batch_id)
FROM inv i JOIN pp2 ON pp2.parent_id = i.product_id WHERE NOT i.has_product
"""

ORACLES = {
    "users_complete": USERS_COMPLETE_SQL,
    "products_complete": PRODUCTS_COMPLETE_SQL,
    "orders_complete": ORDERS_COMPLETE_SQL,
    "users_valid": USERS_VALID_SQL,
    "users_invalid": USERS_INVALID_SQL,
    "products_valid": PRODUCTS_VALID_SQL,
    "products_invalid": PRODUCTS_INVALID_SQL,
    "orders_min_quantity": ORDERS_MIN_QUANTITY_SQL,
    "orders_with_known_user": ORDERS_WITH_KNOWN_USER_SQL,
    "orders_with_known_product": ORDERS_WITH_KNOWN_PRODUCT_SQL,
    "orders_valid": ORDERS_VALID_SQL,
    "orders_invalid": ORDERS_INVALID_SQL,
    "price_to_decimal": PRICE_TO_DECIMAL_SQL,
    "input_counts": INPUT_COUNTS_SQL,
    "row_verdicts": ROW_VERDICTS_SQL,
    "validation_counts": VALIDATION_COUNTS_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "check_unique_email": CHECK_UNIQUE_EMAIL_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_length": CHECK_LENGTH_SQL,
    "check_numeric_fit": CHECK_NUMERIC_FIT_SQL,
    "check_predicate": CHECK_PREDICATE_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "approx_top_buyers": APPROX_TOP_BUYERS_SQL,
}
