"""Independent SQL (DuckDB dialect) stating what the table jobs return.

Each constant is one self-contained statement over the landed tables,
registered as views named ``shop_customers`` ... ``shop_events``. It is an
independent, window-function formulation of the same rules, used by the
tests to check the Spark jobs. Fragments are assembled from small text
helpers so every statement spells out the same cleaning rules.
"""

from __future__ import annotations

from retailstar.functions.parse import MIXED_TIMESTAMP_FORMATS, format_regex
from retailstar.functions.text import NULL_TOKENS, STRIP_PATTERN

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '{STRIP_PATTERN}', '', 'g')"


def _int(c: str, t: str = "BIGINT") -> str:
    d = f"try_cast({c} AS DECIMAL(38,10))"
    return f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {t}) END"


def _key(c: str) -> str:
    # 12 and 12.0 are one id; other text stands for itself.
    return f"coalesce(CAST({_int(c)} AS VARCHAR), {c})"


def _ts(c: str, fmt: str) -> str:
    regex, iso = format_regex(fmt)
    iso = iso.replace("$", "\\")
    return (f"CASE WHEN regexp_matches({c}, '{regex}') "
            f"THEN try_cast(regexp_replace({c}, '{regex}', '{iso}') AS TIMESTAMP) END")


def _ts_mixed(c: str) -> str:
    return "coalesce(" + ", ".join(_ts(c, f) for f in MIXED_TIMESTAMP_FORMATS) + ")"


def _phone(c: str) -> str:
    p1 = f"CASE WHEN {c} = 'UNKNOWN' THEN NULL ELSE {c} END"
    p2 = f"CASE WHEN {_strip(p1)} IN ('', 'nan', '<NA>') THEN NULL ELSE {_strip(p1)} END"
    p3 = f"replace(replace({p2}, '+7', ''), ' ', '')"
    return f"CASE WHEN {p3} IN ('', 'nan', '<NA>') THEN NULL ELSE {p3} END"


def _truthy(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN coalesce(try_cast({s} AS DECIMAL(38,10)) = 0 OR lower({s}) = 'false', false) "
            f"THEN false ELSE true END")


def _locale(c: str) -> str:
    s = _strip(c)
    return (f"CASE WHEN lower({s}) = 'true' OR {s} IN ('1', '1.0', 'ИСТИНА') THEN true "
            f"WHEN lower({s}) = 'false' OR {s} IN ('0', '0.0', 'ЛОЖЬ') THEN false END")


def _tokens_all(cols: tuple[str, ...], table: str, extra: str = "") -> str:
    sel = ", ".join(f"{_tok(c)} AS {c}" for c in cols)
    return f"SELECT rec_no{extra}, {sel} FROM {table}"


def _nan(c: str) -> str:
    return f"coalesce({c}, 'nan')"


def tagged_sql(nulls_equal: bool = True, boolean_mode: str = "truthy") -> str:
    """CTEs ``t_<source>``: every record with ``code``, ``reason`` and ``logged``."""
    cust_part = "email" if nulls_equal else "CASE WHEN email IS NULL THEN rec_no::VARCHAR ELSE 'e:' || email END"
    active = _truthy("is_active") if boolean_mode == "truthy" else _locale("is_active")
    return f"""
r_customers AS ({_tokens_all(('customer_id', 'full_name', 'email', 'phone', 'city', 'created_at'), 'shop_customers', ', src_file')}),
v_customers AS (
  SELECT rec_no, src_file, customer_id AS record_id, {_int('customer_id')} AS customer_id,
         {_strip('full_name')} AS full_name, lower({_strip('email')}) AS email,
         {_phone('phone')} AS phone, city, {_ts('created_at', 'yyyy-MM-dd')} AS created_at,
         CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END AS code0
  FROM r_customers),
w_customers AS (
  SELECT *, row_number() OVER (PARTITION BY code0 IS NULL, {cust_part} ORDER BY rec_no) AS rn FROM v_customers),
t_customers AS (
  SELECT *, coalesce(code0, CASE WHEN rn > 1 THEN 'duplicate_email' END) AS code,
         CASE WHEN code0 IS NOT NULL THEN 'пустой customer_id'
              WHEN rn > 1 THEN 'дубль email: ' || {_nan('email')} END AS reason
  FROM w_customers),
v_orders AS (
  SELECT rec_no, src_file, order_id AS record_id, {_key('order_id')} AS raw_key,
         {_int('order_id')} AS order_id, {_int('customer_id')} AS customer_id,
         {_int('product_id')} AS product_id, {_int('quantity', 'INTEGER')} AS quantity,
         try_cast(quantity AS DECIMAL(38,10)) AS qv, quantity AS raw_quantity,
         try_cast(unit_price AS DECIMAL(18,4)) AS unit_price, currency, status,
         {_ts_mixed('order_timestamp')} AS order_timestamp, customer_id AS raw_customer
  FROM shop_orders),
c_orders AS (
  SELECT *, CASE WHEN order_timestamp IS NULL THEN 'invalid_timestamp'
                 WHEN raw_customer IS NULL THEN 'missing_customer_id'
                 WHEN qv <= 0 THEN 'non_positive_quantity'
                 WHEN qv IS NULL THEN 'missing_quantity' END AS code0
  FROM v_orders),
w_orders AS (SELECT *, row_number() OVER (PARTITION BY code0 IS NULL, raw_key ORDER BY rec_no) AS rn FROM c_orders),
t_orders AS (
  SELECT *, coalesce(code0, CASE WHEN rn > 1 THEN 'duplicate_key' END) AS code,
         CASE code0 WHEN 'invalid_timestamp' THEN 'невалидная дата'
                    WHEN 'missing_customer_id' THEN 'пустой customer_id'
                    WHEN 'non_positive_quantity' THEN 'некорректное количество: ' || {_nan('raw_quantity')} END AS reason
  FROM w_orders),
r_products AS ({_tokens_all(('product_id', 'product_name', 'category', 'price', 'currency', 'is_active'), 'shop_products', ', src_file')}),
v_products AS (
  SELECT rec_no, src_file, product_id AS record_id, {_key('product_id')} AS raw_key, {_int('product_id')} AS product_id,
         {_strip('product_name')} AS product_name, {_strip('category')} AS category,
         try_cast(price AS DECIMAL(18,4)) AS price, price AS raw_price, currency,
         {active} AS is_active
  FROM r_products),
c_products AS (
  SELECT *, CASE WHEN price <= 0 THEN 'non_positive_price' WHEN price IS NULL THEN 'missing_price' END AS code0
  FROM v_products),
w_products AS (SELECT *, row_number() OVER (PARTITION BY code0 IS NULL, raw_key ORDER BY rec_no) AS rn FROM c_products),
t_products AS (
  SELECT *, coalesce(code0, CASE WHEN rn > 1 THEN 'duplicate_key' END) AS code,
         CASE WHEN code0 = 'non_positive_price' THEN 'некорректная цена: ' || {_nan('raw_price')}
              WHEN code0 IS NULL AND rn > 1 THEN 'дубль product_id' END AS reason
  FROM w_products),
r_payments AS ({_tokens_all(('payment_id', 'order_id', 'amount', 'currency', 'payment_method', 'payment_timestamp'), 'shop_payments', ', src_file')}),
v_payments AS (
  SELECT rec_no, src_file, payment_id AS record_id, {_key('payment_id')} AS raw_key, {_int('payment_id')} AS payment_id,
         {_int('order_id')} AS order_id, try_cast(amount AS DECIMAL(18,4)) AS amount, amount AS raw_amount,
         currency, coalesce(payment_method, 'unknown') AS payment_method,
         {_ts('payment_timestamp', 'yyyy-MM-dd HH:mm:ss')} AS payment_timestamp
  FROM r_payments),
c_payments AS (
  SELECT *, CASE WHEN amount IS NULL THEN 'invalid_amount' WHEN amount <= 0 THEN 'non_positive_amount' END AS code0
  FROM v_payments),
w_payments AS (SELECT *, row_number() OVER (PARTITION BY code0 IS NULL, raw_key ORDER BY rec_no) AS rn FROM c_payments),
t_payments AS (
  SELECT *, coalesce(code0, CASE WHEN rn > 1 THEN 'duplicate_key' END) AS code,
         CASE code0 WHEN 'invalid_amount' THEN 'некорректная сумма (error_amount)'
                    WHEN 'non_positive_amount' THEN 'сумма <= 0: ' || {_nan('raw_amount')} END AS reason
  FROM w_payments),
r_events AS ({_tokens_all(('event_id', 'customer_id', 'product_id', 'event_type', 'event_timestamp'), 'shop_events', ', src_file, arrived_at')}),
v_events AS (
  SELECT rec_no, src_file, arrived_at, event_id AS record_id, event_id AS raw_key, {_int('event_id')} AS event_id,
         {_int('customer_id')} AS customer_id, {_int('product_id')} AS product_id, event_type,
         {_ts('event_timestamp', 'yyyy-MM-dd HH:mm:ss')} AS event_timestamp, customer_id AS raw_customer
  FROM r_events),
c_events AS (
  SELECT *, CASE WHEN event_timestamp IS NULL THEN 'invalid_timestamp'
                 WHEN raw_customer IS NULL THEN 'missing_customer_id' END AS code0
  FROM v_events),
w_events AS (SELECT *, row_number() OVER (PARTITION BY code0 IS NULL, raw_key ORDER BY rec_no) AS rn FROM c_events),
t_events AS (
  SELECT *, coalesce(code0, CASE WHEN rn > 1 THEN 'duplicate_key' END) AS code,
         CASE code0 WHEN 'invalid_timestamp' THEN 'невалидный timestamp'
                    WHEN 'missing_customer_id' THEN 'пустой customer_id' END AS reason
  FROM w_events)"""


WAREHOUSE_CTES = "WITH " + tagged_sql() + """,
clean_customers AS (SELECT rec_no, customer_id, full_name, email, phone, city, created_at FROM t_customers WHERE code IS NULL),
clean_orders AS (SELECT rec_no, order_id, customer_id, product_id, quantity, unit_price, currency, status, order_timestamp FROM t_orders WHERE code IS NULL),
clean_products AS (SELECT rec_no, product_id, product_name, category, price, currency, is_active FROM t_products WHERE code IS NULL),
clean_payments AS (SELECT rec_no, payment_id, order_id, amount, currency, payment_method, payment_timestamp FROM t_payments WHERE code IS NULL),
clean_events AS (SELECT rec_no, event_id, customer_id, product_id, event_type, event_timestamp FROM t_events WHERE code IS NULL),
dim_customers AS (SELECT customer_id, full_name, email, phone, city, created_at FROM clean_customers),
dim_products AS (SELECT product_id, product_name, category, price, currency, is_active FROM clean_products),
fact_orders AS (
  SELECT order_id, customer_id, product_id, CAST(order_timestamp AS DATE) AS date_id, quantity, unit_price,
         CAST(quantity * unit_price AS DECIMAL(29,4)) AS total_amount, currency, status FROM clean_orders),
fact_payments AS (
  SELECT payment_id, order_id, CAST(payment_timestamp AS DATE) AS date_id, payment_method, amount, currency FROM clean_payments),
fact_events AS (
  SELECT event_id, customer_id, product_id, CAST(event_timestamp AS DATE) AS date_id, event_type FROM clean_events),
dates AS (
  SELECT CAST(order_timestamp AS DATE) AS date_id FROM clean_orders
  UNION SELECT CAST(payment_timestamp AS DATE) FROM clean_payments
  UNION SELECT CAST(event_timestamp AS DATE) FROM clean_events),
dim_date AS (
  SELECT date_id, CAST(day(date_id) AS INTEGER) AS day, CAST(month(date_id) AS INTEGER) AS month,
         CAST(year(date_id) AS INTEGER) AS year, CAST(isodow(date_id) - 1 AS INTEGER) AS weekday,
         monthname(date_id) AS month_name
  FROM dates WHERE date_id IS NOT NULL),
rejects AS (
  SELECT 'customers' AS source, rec_no, record_id, code AS reason_code, reason, true AS logged, src_file FROM t_customers WHERE code IS NOT NULL
  UNION ALL SELECT 'orders', rec_no, record_id, code, reason, code NOT IN ('missing_quantity', 'duplicate_key'), src_file FROM t_orders WHERE code IS NOT NULL
  UNION ALL SELECT 'products', rec_no, record_id, code, reason, code <> 'missing_price', src_file FROM t_products WHERE code IS NOT NULL
  UNION ALL SELECT 'payments', rec_no, record_id, code, reason, code <> 'duplicate_key', src_file FROM t_payments WHERE code IS NOT NULL
  UNION ALL SELECT 'events', rec_no, record_id, code, reason, code <> 'duplicate_key', src_file FROM t_events WHERE code IS NOT NULL)
"""

_M = "CAST(round({}, 2) AS DECIMAL(38,2))"

CLEAN_CUSTOMERS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_customers"
CLEAN_ORDERS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_orders"
CLEAN_PRODUCTS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_products"
CLEAN_PAYMENTS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_payments"
CLEAN_EVENTS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_events"
CLEAN_CUSTOMERS_NULLS_DISTINCT_SQL = ("WITH " + tagged_sql(nulls_equal=False) +
    " SELECT rec_no, customer_id, full_name, email, phone, city, created_at FROM t_customers WHERE code IS NULL")
CLEAN_PRODUCTS_LOCALE_SQL = ("WITH " + tagged_sql(boolean_mode="locale") +
    " SELECT rec_no, product_id, product_name, category, price, currency, is_active FROM t_products WHERE code IS NULL")

REJECT_LOG_SQL = WAREHOUSE_CTES + "SELECT source, rec_no, record_id, reason_code, reason, logged FROM rejects"
REJECT_SUMMARY_SQL = WAREHOUSE_CTES + (
    "SELECT source, reason_code, logged, count(*) AS rows FROM rejects GROUP BY ALL")
REJECT_RATE_BY_FILE_SQL = WAREHOUSE_CTES + """,
files AS (
  SELECT 'customers' AS source, src_file, count(*) AS records FROM shop_customers GROUP BY ALL
  UNION ALL SELECT 'orders', src_file, count(*) FROM shop_orders GROUP BY ALL
  UNION ALL SELECT 'products', src_file, count(*) FROM shop_products GROUP BY ALL
  UNION ALL SELECT 'payments', src_file, count(*) FROM shop_payments GROUP BY ALL
  UNION ALL SELECT 'events', src_file, count(*) FROM shop_events GROUP BY ALL),
rj AS (SELECT source, src_file, count(*) FILTER (WHERE logged) AS logged, count(*) FILTER (WHERE NOT logged) AS silent
       FROM rejects GROUP BY ALL)
SELECT f.source, f.src_file, f.records, coalesce(rj.logged, 0) AS logged, coalesce(rj.silent, 0) AS silent,
       (coalesce(rj.logged, 0) + coalesce(rj.silent, 0)) / f.records AS reject_share
FROM files f LEFT JOIN rj USING (source, src_file)"""

DIM_CUSTOMERS_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_products"
DIM_DATE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date"
FACT_ORDERS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_orders"
FACT_PAYMENTS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_payments"
FACT_EVENTS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_events"

DAILY_REVENUE_SQL = WAREHOUSE_CTES + f"""
SELECT d.date_id, d.weekday, count(*) AS orders, {_M.format('sum(o.total_amount)')} AS revenue
FROM fact_orders o JOIN dim_date d ON o.date_id = d.date_id GROUP BY d.date_id, d.weekday"""

TOP_BUYERS_TRUE_ORDERS_SQL = WAREHOUSE_CTES + """,
oc AS (SELECT customer_id, count(*) AS n FROM fact_orders GROUP BY 1),
ec AS (SELECT customer_id, max(date_id) AS last_activity FROM fact_events GROUP BY 1)
SELECT c.customer_id, c.full_name, oc.n AS total_orders, ec.last_activity
FROM dim_customers c JOIN oc ON c.customer_id = oc.customer_id LEFT JOIN ec ON c.customer_id = ec.customer_id
ORDER BY total_orders DESC, c.customer_id LIMIT 5"""

CUSTOMERS_WITHOUT_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT c.customer_id, c.full_name, c.email, c.created_at
FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.customer_id = c.customer_id)
ORDER BY c.created_at DESC NULLS FIRST, c.customer_id"""

COUNT_CUSTOMERS_WITHOUT_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT count(*) AS count FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.customer_id = c.customer_id)"""

COUNT_ORDERING_CUSTOMERS_SQL = WAREHOUSE_CTES + "SELECT count(DISTINCT customer_id) AS customers FROM fact_orders"

REVENUE_BY_CATEGORY_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT CAST(year(o.date_id) AS INTEGER) AS year, CAST(month(o.date_id) AS INTEGER) AS month, p.category,
       count(*) AS orders, {_M.format('sum(o.total_amount)')} AS revenue
FROM fact_orders o JOIN dim_products p ON o.product_id = p.product_id GROUP BY ALL"""

REVENUE_BY_STATUS_CURRENCY_SQL = WAREHOUSE_CTES + f"""
SELECT status, currency, count(*) AS orders, sum(quantity) AS units, {_M.format('sum(total_amount)')} AS revenue
FROM fact_orders GROUP BY ALL"""

PAYMENT_METHOD_MIX_SQL = WAREHOUSE_CTES + f"""
SELECT payment_method, count(*) AS payments, {_M.format('sum(amount)')} AS amount FROM fact_payments GROUP BY ALL"""

ORDER_PAYMENT_BALANCE_SQL = WAREHOUSE_CTES + """,
p AS (SELECT order_id, count(*) AS n, sum(amount) AS paid FROM fact_payments GROUP BY 1)
SELECT o.order_id, o.total_amount AS order_total, coalesce(p.n, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,4)) AS paid,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(38,4)) AS balance
FROM fact_orders o LEFT JOIN p ON o.order_id = p.order_id"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = WAREHOUSE_CTES + f""",
o AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS s, min(date_id) AS f, max(date_id) AS l FROM fact_orders GROUP BY 1),
e AS (SELECT customer_id, count(*) AS n, max(date_id) AS l FROM fact_events GROUP BY 1)
SELECT c.customer_id, coalesce(o.n, 0) AS orders, {_M.format('o.s')} AS total_spent,
       o.f AS first_order_date, o.l AS last_order_date, coalesce(e.n, 0) AS events, e.l AS last_event_date
FROM dim_customers c LEFT JOIN o ON c.customer_id = o.customer_id LEFT JOIN e ON c.customer_id = e.customer_id"""

DAILY_EVENT_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT date_id, event_type, count(*) AS events, count(DISTINCT customer_id) AS customers FROM fact_events GROUP BY ALL"""

PRODUCT_VIEW_TO_ORDER_SQL = WAREHOUSE_CTES + """,
v AS (SELECT DISTINCT product_id, customer_id FROM fact_events WHERE lower(event_type) = 'view' AND customer_id IS NOT NULL),
b AS (SELECT DISTINCT product_id, customer_id FROM fact_orders WHERE customer_id IS NOT NULL),
s AS (
  SELECT p.product_id,
         (SELECT count(*) FROM v WHERE v.product_id = p.product_id) AS viewers,
         (SELECT count(*) FROM b WHERE b.product_id = p.product_id) AS buyers,
         (SELECT count(*) FROM v JOIN b USING (product_id, customer_id) WHERE v.product_id = p.product_id) AS "both"
  FROM dim_products p)
SELECT product_id, viewers, buyers, "both", CASE WHEN viewers > 0 THEN "both" / viewers END AS view_to_order FROM s"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = WAREHOUSE_CTES + """,
a AS (
  SELECT year(date_id) AS y, month(date_id) AS m, customer_id, 'o' AS k FROM fact_orders
  UNION ALL SELECT year(date_id), month(date_id), customer_id, 'e' FROM fact_events)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       count(DISTINCT customer_id) FILTER (WHERE k = 'o') AS ordering,
       count(DISTINCT customer_id) FILTER (WHERE k = 'e') AS browsing,
       count(DISTINCT customer_id) AS active
FROM a WHERE y IS NOT NULL GROUP BY ALL"""

SIGNUP_COHORT_CONVERSION_SQL = WAREHOUSE_CTES + """,
o AS (SELECT customer_id, count(*) AS n FROM fact_orders GROUP BY 1)
SELECT CAST(year(c.created_at) AS INTEGER) AS year, CAST(month(c.created_at) AS INTEGER) AS month,
       count(*) AS customers, count(o.n) AS ordering, coalesce(sum(o.n), 0) AS orders
FROM dim_customers c LEFT JOIN o ON c.customer_id = o.customer_id GROUP BY ALL"""

ORPHAN_KEYS_REPORT_SQL = WAREHOUSE_CTES + """
SELECT 'fact_orders' AS fact_table, 'customer_id' AS key_column, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM fact_orders
UNION ALL SELECT 'fact_orders', 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))
FROM fact_orders
UNION ALL SELECT 'fact_payments', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL))
FROM fact_payments
UNION ALL SELECT 'fact_events', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL))
FROM fact_events
UNION ALL SELECT 'fact_events', 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))
FROM fact_events"""

ORPHAN_KEYS_REPORT_SQL = ("SELECT fact_table, key_column, rows, null_keys, orphan_rows, "
                          "CASE WHEN rows > 0 THEN orphan_rows / rows ELSE 0.0 END AS orphan_share FROM ("
                          + ORPHAN_KEYS_REPORT_SQL + ")")

CLEAN_SOURCES_SQL = WAREHOUSE_CTES + """,
ins AS (
  SELECT 'customers' AS source, count(*) AS rows_in FROM shop_customers
  UNION ALL SELECT 'orders', count(*) FROM shop_orders
  UNION ALL SELECT 'products', count(*) FROM shop_products
  UNION ALL SELECT 'payments', count(*) FROM shop_payments
  UNION ALL SELECT 'events', count(*) FROM shop_events),
kept AS (
  SELECT 'customers' AS source, count(*) AS kept FROM clean_customers
  UNION ALL SELECT 'orders', count(*) FROM clean_orders
  UNION ALL SELECT 'products', count(*) FROM clean_products
  UNION ALL SELECT 'payments', count(*) FROM clean_payments
  UNION ALL SELECT 'events', count(*) FROM clean_events),
rj AS (SELECT source, count(*) FILTER (WHERE logged) AS logged, count(*) FILTER (WHERE NOT logged) AS silent FROM rejects GROUP BY 1)
SELECT ins.source, rows_in, kept, coalesce(logged, 0) AS logged, coalesce(silent, 0) AS silent
FROM ins JOIN kept USING (source) LEFT JOIN rj USING (source)"""


def _profile_part(table: str, cols: tuple[str, ...]) -> str:
    rows = []
    for c in cols:
        rows.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS null_tokens, "
            f"count(*) FILTER (WHERE {_strip(c)} <> {c}) AS padded, "
            f"count(DISTINCT {c}) AS distinct_values FROM {table}")
    return " UNION ALL ".join(rows)


_RAW = {
    "customers": ("customer_id", "full_name", "email", "phone", "city", "created_at"),
    "orders": ("order_id", "customer_id", "product_id", "quantity", "unit_price", "currency", "status",
               "order_timestamp"),
    "products": ("product_id", "product_name", "category", "price", "currency", "is_active"),
    "payments": ("payment_id", "order_id", "amount", "currency", "payment_method", "payment_timestamp"),
    "events": ("event_id", "customer_id", "product_id", "event_type", "event_timestamp"),
}
_IDS = {"customers": "customer_id", "orders": "order_id", "products": "product_id",
        "payments": "payment_id", "events": "event_id"}

DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile_part(f"shop_{s}", cols) for s, cols in _RAW.items())


def _dup_part(source: str) -> str:
    cols = _RAW[source]
    ident = _strip(_IDS[source] if source == "orders" else _tok(_IDS[source]))
    same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in cols)
    return f"""SELECT '{source}' AS source, r.rec_no, r._id AS record_id, f.rec_no AS first_rec_no, ({same}) AS same_content
FROM (SELECT *, {ident} AS _id FROM shop_{source}) r
JOIN (SELECT * FROM (SELECT *, {ident} AS _id, row_number() OVER (PARTITION BY {ident} ORDER BY rec_no) AS rn FROM shop_{source}) WHERE rn = 1) f
  ON r._id = f._id AND r.rec_no > f.rec_no"""


DUPLICATE_RECORDS_SQL = " UNION ALL ".join(_dup_part(s) for s in _RAW)

EMAIL_COLLISION_GROUPS_SQL = f"""
WITH r AS (
  SELECT rec_no, {_int(_tok('customer_id'))} AS customer_id, lower({_strip(_tok('email'))}) AS email
  FROM shop_customers WHERE {_tok('customer_id')} IS NOT NULL)
SELECT email, count(DISTINCT customer_id) AS customers, count(*) AS records,
       arg_min(customer_id, rec_no) AS kept_customer_id
FROM r WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) >= 2"""

LATE_EVENT_REPORT_SQL = f"""
WITH e AS (
  SELECT arrived_at, {_ts(_tok('event_timestamp'), 'yyyy-MM-dd HH:mm:ss')} AS ts
  FROM shop_events WHERE {_tok('customer_id')} IS NOT NULL)
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS records,
       count(*) FILTER (WHERE date_diff('second', ts, arrived_at) > 86400) AS late_records,
       max(date_diff('second', ts, arrived_at)) AS max_delay_seconds
FROM e WHERE ts IS NOT NULL GROUP BY 1"""

REJECT_REASONS_SQL = WAREHOUSE_CTES + (
    "SELECT source, reason_code, reason, count(*) AS rows FROM rejects WHERE logged GROUP BY ALL")

UNPAID_ORDERS_BY_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT CAST(year(o.date_id) AS INTEGER) AS year, CAST(month(o.date_id) AS INTEGER) AS month,
       count(*) AS orders, {_M.format('sum(o.total_amount)')} AS amount
FROM fact_orders o
WHERE NOT EXISTS (SELECT 1 FROM fact_payments p WHERE p.order_id = o.order_id)
GROUP BY ALL"""

REPEAT_BUYERS_BY_MONTH_SQL = WAREHOUSE_CTES + """,
m AS (SELECT DISTINCT customer_id, date_trunc('month', date_id) AS m FROM fact_orders WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first_m FROM m GROUP BY 1)
SELECT CAST(year(m.m) AS INTEGER) AS year, CAST(month(m.m) AS INTEGER) AS month, count(*) AS customers,
       count(*) FILTER (WHERE f.first_m < m.m) AS repeat_customers
FROM m JOIN f USING (customer_id) GROUP BY ALL"""

# Every kept customer record with the number and last day of its events.
CUSTOMERS_WITH_EVENTS_SQL = WAREHOUSE_CTES + """
SELECT c.*, coalesce(e.events, 0) AS events, e.last_event_date
FROM dim_customers c LEFT JOIN (
  SELECT customer_id, count(*) AS events, max(date_id) AS last_event_date FROM fact_events GROUP BY customer_id) e
  ON c.customer_id = e.customer_id"""

# Events after the customer's order before this one, up to this one; of orders at the same time, the first record has them.
ORDER_JOURNEYS_SQL = WAREHOUSE_CTES + """,
turns AS (
  SELECT customer_id, order_timestamp, min(rec_no) AS rec_no,
         lag(order_timestamp) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS since
  FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id, order_timestamp)
SELECT o.order_id, o.customer_id, count(e.event_timestamp) AS events,
       min(e.event_timestamp) AS first_event_at, max(e.event_timestamp) AS last_event_at,
       coalesce(bool_or(lower(e.event_type) = 'view' AND e.product_id = o.product_id), false) AS viewed_product
FROM clean_orders o LEFT JOIN turns t ON t.rec_no = o.rec_no AND t.customer_id = o.customer_id
LEFT JOIN clean_events e ON e.customer_id = t.customer_id AND e.event_timestamp <= t.order_timestamp
                        AND (t.since IS NULL OR e.event_timestamp > t.since)
GROUP BY o.rec_no, o.order_id, o.customer_id"""
