"""Reference SQL for DuckDB stating the expected result of the jobs in ``jobs``.

Each constant is a complete query over the delivered tables registered as views
under their names (``fixed_width_orders``, ``tab_orders``, ``comma_orders``,
``order_feed``, ``catalog_xml``). They restate every rule independently of Spark:
field cutting and splitting, cleaning, typing, JSON and XML extraction, joins and
aggregates. Timestamps are naive UTC. Tests run them next to the Spark jobs and
compare the results.

Jobs whose output carries load times, random load ids or estimates have no entry.
"""

from __future__ import annotations

from salesyard.schemas import FIXED_WIDTH_LAYOUT, ORDER_FIELDS

# ------------------------------------------------------------------ scalar rules


def _clean(x: str) -> str:
    return f"CASE WHEN trim({x}) IN ('', 'null') THEN NULL ELSE trim({x}) END"


def _epoch(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) <= 253402300799 THEN make_timestamp(CAST({x} AS BIGINT) * 1000000) END"


def _month(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"


def _digits_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _whole_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _price(x: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(trim({x}) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))"


def _ssn(x: str) -> str:
    bare = f"replace({x}, '-', '')"
    return f"CASE WHEN regexp_full_match({bare}, '[0-9]+') THEN TRY_CAST({bare} AS BIGINT) END"


def _instant(x: str) -> str:
    t = f"trim({x})"
    zoned = f"CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') THEN {t} ELSE {t} || 'Z' END"
    return f"make_timestamp(epoch_us(TRY_CAST({zoned} AS TIMESTAMPTZ)))"


def _xml_decode(x: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), "
        f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"
    )


def _xml_child(name: str) -> str:
    pat = f"<{name}>([^<]*)</{name}>"
    return f"CASE WHEN regexp_matches(xml, '{pat}') THEN {_xml_decode(f'regexp_extract(xml, {chr(39)}{pat}{chr(39)}, 1)')} END"


def _xml_attr(element: str, attr: str) -> str:
    pat = f'<{element}\\b[^>]*\\b{attr}="([^"]*)"'
    return f"CASE WHEN regexp_matches(xml, '{pat}') THEN {_xml_decode(f'regexp_extract(xml, {chr(39)}{pat}{chr(39)}, 1)')} END"


def _unquote(f: str) -> str:
    return (
        f"CASE WHEN {f} = 'null' THEN NULL "
        f"WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
    )


# ------------------------------------------------------------------ readers

FIXED_WIDTH_FIELDS = ",\n  ".join(f"substring(record, {s}, {w}) AS {n}" for n, s, w in FIXED_WIDTH_LAYOUT)
TAB_FIELDS = ",\n  ".join(
    f"CASE WHEN string_split(record, chr(9))[{i + 1}] = 'null' THEN NULL ELSE string_split(record, chr(9))[{i + 1}] END AS {n}"
    for i, n in enumerate(ORDER_FIELDS)
)
COMMA_FIELDS = ",\n  ".join(f"{_unquote(f'parts[{i + 1}]')} AS {n}" for i, n in enumerate(ORDER_FIELDS))
COMMA_PARTS = """regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts"""

READ_FIXED_WIDTH = f"SELECT line_id,\n  {FIXED_WIDTH_FIELDS}\nFROM fixed_width_orders"
READ_TAB_DELIMITED = f"SELECT line_id,\n  {TAB_FIELDS}\nFROM tab_orders WHERE line_no <> 1"
READ_COMMA_DELIMITED = (
    f"SELECT line_id,\n  {COMMA_FIELDS}\nFROM (SELECT line_id, line_no, {COMMA_PARTS} FROM comma_orders) WHERE line_no <> 1"
)

_CLEANED = ",\n    ".join(f"{_clean(n)} AS {n}" for n in ORDER_FIELDS)

# The landed rows (without load time) and the tables derived from them.
BASE_CTES = f"""
raw_lines AS (
  SELECT 'fixed' AS fmt, line_id, file_name, record,
  {FIXED_WIDTH_FIELDS}
  FROM fixed_width_orders
  UNION ALL BY NAME
  SELECT 'tab' AS fmt, line_id, file_name, record,
  {TAB_FIELDS}
  FROM tab_orders WHERE line_no <> 1
  UNION ALL BY NAME
  SELECT 'comma' AS fmt, line_id, file_name, record,
  {COMMA_FIELDS}
  FROM (SELECT line_id, line_no, file_name, record, {COMMA_PARTS} FROM comma_orders) WHERE line_no <> 1
),
landed AS (
  SELECT line_id, fmt, record,
    {_CLEANED},
    file_name AS ingest_file_name
  FROM raw_lines
),
batch_orders AS (
  SELECT order_id, customer_id, sales_rep_id, shipping_address_attention, shipping_address_address,
    shipping_address_city, shipping_address_state, shipping_address_zip, submitted_at, submitted_yyyy_mm,
    min(ingest_file_name) AS ingest_file_name
  FROM (
    SELECT order_id, customer_id, sales_rep_id, shipping_address_attention, shipping_address_address,
      shipping_address_city, shipping_address_state, {_digits_int('shipping_address_zip')} AS shipping_address_zip,
      {_epoch('submitted_at')} AS submitted_at, {_month(_epoch('submitted_at'))} AS submitted_yyyy_mm, ingest_file_name
    FROM landed)
  GROUP BY ALL
),
batch_items AS (
  SELECT order_id, product_id, {_whole_int('product_quantity')} AS product_quantity,
    {_price('product_sold_price')} AS product_sold_price, ingest_file_name,
    sales_rep_id, shipping_address_state, {_month(_epoch('submitted_at'))} AS submitted_yyyy_mm
  FROM landed
),
reps AS (
  SELECT sales_rep_id, sales_rep_ssn, sales_rep_first_name, sales_rep_last_name, sales_rep_address,
    sales_rep_city, sales_rep_state, sales_rep_zip, _error_ssn_format, min(ingest_file_name) AS ingest_file_name
  FROM (
    SELECT sales_rep_id, {_ssn('sales_rep_ssn')} AS sales_rep_ssn, sales_rep_first_name, sales_rep_last_name,
      sales_rep_address, sales_rep_city, sales_rep_state, {_digits_int('sales_rep_zip')} AS sales_rep_zip,
      coalesce(contains(sales_rep_ssn, '-'), false) AS _error_ssn_format, ingest_file_name
    FROM landed)
  GROUP BY ALL
),
feed_docs AS (
  SELECT *, CASE WHEN valid THEN payload END AS doc FROM (
    SELECT file_name, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
      CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS valid
    FROM order_feed)
),
feed_orders AS (
  SELECT doc->>'$.orderId' AS order_id, doc->>'$.customerID' AS customer_id,
    doc->>'$.salesRepId' AS sales_rep_id,
    doc->>'$.shippingAddress.attention' AS shipping_address_attention,
    doc->>'$.shippingAddress.address' AS shipping_address_address,
    doc->>'$.shippingAddress.city' AS shipping_address_city,
    doc->>'$.shippingAddress.state' AS shipping_address_state,
    {_digits_int("trim(doc->>'$.shippingAddress.zip')")} AS shipping_address_zip,
    {_instant("doc->>'$.submittedAt'")} AS submitted_at,
    {_month(_instant("doc->>'$.submittedAt'"))} AS submitted_yyyy_mm,
    file_name AS ingest_file_name, arrived_at
  FROM feed_docs WHERE valid
),
feed_item_json AS (
  SELECT file_name, doc, unnest(json_extract(doc, '$.products[*]')) AS item
  FROM feed_docs WHERE valid
),
feed_items AS (
  SELECT doc->>'$.orderId' AS order_id, item->>'$.productId' AS product_id,
    {_whole_int("trim(item->>'$.quantity')")} AS product_quantity,
    {_price("item->>'$.soldPrice'")} AS product_sold_price, file_name AS ingest_file_name,
    doc->>'$.salesRepId' AS sales_rep_id, doc->>'$.shippingAddress.state' AS shipping_address_state,
    {_month(_instant("doc->>'$.submittedAt'"))} AS submitted_yyyy_mm
  FROM feed_item_json
),
all_orders AS (
  SELECT * FROM batch_orders UNION ALL BY NAME SELECT * EXCLUDE (arrived_at) FROM feed_orders
),
all_items AS (
  SELECT * FROM batch_items UNION ALL BY NAME SELECT * FROM feed_items
),
catalog AS (
  SELECT element_id,
    {_xml_attr('product', 'product_id')} AS product_id,
    {_xml_child('color')} AS color,
    {_xml_child('model_name')} AS model_name,
    {_xml_child('model_number')} AS model_number,
    {_xml_child('size')} AS size,
    {_xml_attr('price', 'base_price')} AS base_price,
    {_xml_attr('price', 'color_adj')} AS color_adj,
    {_xml_attr('price', 'size_adj')} AS size_adj,
    {_xml_child('usd')} AS usd
  FROM catalog_xml
),
products AS (
  SELECT product_id, color, model_name, model_number, size,
    TRY_CAST(base_price AS DOUBLE) AS base_price, TRY_CAST(color_adj AS DOUBLE) AS color_adj,
    TRY_CAST(size_adj AS DOUBLE) AS size_adj, TRY_CAST(usd AS DOUBLE) AS price
  FROM catalog WHERE TRY_CAST(trim(usd) AS DECIMAL(38,18)) IS NOT NULL
),
star_lines AS (
  SELECT i.order_id, i.product_id, i.product_quantity, i.product_sold_price, p.color,
    TRY_CAST(p.price AS DECIMAL(24,6)) AS price
  FROM all_items i JOIN products p ON i.product_id = p.product_id
),
star AS (
  SELECT l.*, o.shipping_address_state, o.sales_rep_id, r.sales_rep_first_name, r.sales_rep_last_name,
    r._error_ssn_format,
    (l.product_sold_price - l.price) * CAST(l.product_quantity AS DECIMAL(10,0)) AS profit
  FROM star_lines l
  JOIN all_orders o ON l.order_id = o.order_id
  JOIN reps r ON o.sales_rep_id = r.sales_rep_id
)
"""


def _with(select: str) -> str:
    """A query over the base tables; one that starts with a comma adds tables of its own."""
    return f"WITH {BASE_CTES.strip()}\n{select}"


def _avg6(col: str) -> str:
    """Per-row average rounded half up to 6 places, exactly, as decimal(14,6)."""
    cents = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    micros = f"CASE WHEN {cents} >= 0 THEN (2 * {cents} * 10000 + {n}) // (2 * {n}) ELSE -((2 * (-{cents}) * 10000 + {n}) // (2 * {n})) END"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({micros} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END"


_AMOUNT = "CAST(product_quantity AS DECIMAL(10,0)) * product_sold_price"

# ------------------------------------------------------------------ queries

READ_PRODUCT_XML = _with("SELECT * FROM catalog")

READ_ORDER_JSON = _with(
    """SELECT file_name, valid,
  CASE WHEN valid THEN doc->>'$.orderId' END AS order_id,
  CASE WHEN valid THEN doc->>'$.customerID' END AS customer_id,
  CASE WHEN valid THEN doc->>'$.salesRepId' END AS sales_rep_id,
  CASE WHEN valid THEN doc->>'$.submittedAt' END AS submitted_text,
  CASE WHEN json_type(doc, '$.products') = 'ARRAY' THEN CAST(json_array_length(doc, '$.products') AS INTEGER) END AS product_count
FROM feed_docs"""
)

LOAD_PRODUCTS = _with("SELECT * FROM products")

PRODUCT_LINE_ITEMS = _with(
    """SELECT i.order_id, i.product_id, i.product_quantity, i.product_sold_price, p.color, p.model_name,
  p.model_number, p.size, TRY_CAST(p.base_price AS DECIMAL(10,2)) AS base_price,
  TRY_CAST(p.color_adj AS DECIMAL(10,1)) AS color_adj, TRY_CAST(p.size_adj AS DECIMAL(10,2)) AS size_adj,
  TRY_CAST(p.price AS DECIMAL(10,2)) AS price
FROM all_items i JOIN products p ON i.product_id = p.product_id"""
)

ORDERS_BY_STATE = _with(
    """SELECT shipping_address_state, count(*) AS count FROM all_orders
GROUP BY shipping_address_state ORDER BY count DESC, shipping_address_state ASC NULLS FIRST"""
)

SOLD_PRICE_STATS = _with(
    f"""SELECT {_avg6('product_sold_price')} AS "avg(product_sold_price)",
  min(product_sold_price) AS "min(product_sold_price)", max(product_sold_price) AS "max(product_sold_price)"
FROM star WHERE color = 'green' AND shipping_address_state = 'NC' AND _error_ssn_format"""
)

_PROFIT_BY_REP = """SELECT sales_rep_id, sales_rep_first_name, sales_rep_last_name, count(*) AS line_count,
  CAST(sum(profit) AS DOUBLE) AS total_profit
FROM star GROUP BY sales_rep_id, sales_rep_first_name, sales_rep_last_name"""

PROFIT_BY_REP = _with(f"{_PROFIT_BY_REP}\nORDER BY total_profit DESC NULLS LAST, sales_rep_id ASC")

TOP_REP_BY_PROFIT = _with(
    f"""SELECT sales_rep_first_name, sales_rep_last_name, total_profit AS "sum(total_profit)"
FROM ({_PROFIT_BY_REP}) WHERE total_profit IS NOT NULL
ORDER BY total_profit DESC, sales_rep_id, sales_rep_first_name, sales_rep_last_name LIMIT 1"""
)

TOP_REP_NAME_BY_PROFIT = _with(
    """SELECT sales_rep_first_name, sales_rep_last_name, CAST(sum(profit) AS DOUBLE) AS "sum(total_profit)"
FROM star GROUP BY sales_rep_first_name, sales_rep_last_name HAVING sum(profit) IS NOT NULL
ORDER BY 3 DESC, 1, 2 LIMIT 1"""
)

STATE_PROFIT = _with(
    """SELECT shipping_address_state, count(*) AS line_count, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM star GROUP BY shipping_address_state"""
)

SOLD_PRICE_STATS_BY_GROUP = _with(
    f"""SELECT color, shipping_address_state, _error_ssn_format, count(*) AS line_count,
  {_avg6('product_sold_price')} AS avg_price, min(product_sold_price) AS min_price, max(product_sold_price) AS max_price
FROM star GROUP BY color, shipping_address_state, _error_ssn_format"""
)

_CUSTOMER_SUMMARY = """SELECT customer_id, count(DISTINCT order_id) AS order_count, min(submitted_at) AS first_order_at,
  max(submitted_at) AS last_order_at, count(DISTINCT shipping_address_state) AS states
FROM all_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_ORDER_SUMMARY = _with(_CUSTOMER_SUMMARY)

NEW_CUSTOMERS_BY_MONTH = _with(
    f"""SELECT strftime(first_order_at, '%Y-%m') AS first_month, count(*) AS new_customers
FROM ({_CUSTOMER_SUMMARY}) WHERE first_order_at IS NOT NULL GROUP BY 1"""
)

_HEADER_TEXTS = [
    "customer_id",
    "sales_rep_id",
    "shipping_address_attention",
    "shipping_address_address",
    "shipping_address_city",
    "shipping_address_state",
]
_HEADER_COLUMNS = [*_HEADER_TEXTS, "shipping_address_zip", "submitted_at"]


def _repaired(name: str) -> str:
    """The value most rows of an order hold, and whether they differ."""
    longer = f"length({name}) DESC, " if name in _HEADER_TEXTS else ""
    return f"""{name}_votes AS (
  SELECT order_id, {name}, count(*) AS n FROM headers GROUP BY ALL
),
{name}_best AS (
  SELECT order_id, first({name} ORDER BY {name} IS NULL, n DESC, {longer}{name}) AS {name},
    CAST(count(*) > 1 AS INTEGER) AS differs
  FROM {name}_votes GROUP BY order_id
)"""


REPAIR_ORDERS = _with(
    f""", headers AS (
  SELECT order_id, {", ".join(_HEADER_TEXTS)}, {_digits_int("shipping_address_zip")} AS shipping_address_zip,
    {_epoch("submitted_at")} AS submitted_at
  FROM landed WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, {", ".join(_HEADER_COLUMNS)} FROM feed_orders WHERE order_id IS NOT NULL
),
{", ".join(map(_repaired, _HEADER_COLUMNS))}
SELECT order_id, {", ".join(_HEADER_COLUMNS)}, {_month("submitted_at")} AS submitted_yyyy_mm,
  {" + ".join(f"{x}_best.differs" for x in _HEADER_COLUMNS)} AS repaired
FROM customer_id_best {" ".join(f"JOIN {x}_best USING (order_id)" for x in _HEADER_COLUMNS[1:])}"""
)

CUSTOMER_RETENTION = _with(
    """, months AS (
  SELECT DISTINCT customer_id, submitted_yyyy_mm AS month FROM all_orders
  WHERE customer_id IS NOT NULL AND submitted_at IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS first_month FROM months GROUP BY customer_id),
sizes AS (SELECT first_month, count(*) AS customers FROM firsts GROUP BY first_month)
SELECT first_month,
  CAST(date_diff('month', CAST(first_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_since,
  any_value(customers) AS customers, count(*) AS active_customers
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (first_month) GROUP BY first_month, month"""
)

ORDERS_BY_MONTH = _with(
    """SELECT submitted_yyyy_mm, count(*) AS order_rows, count(DISTINCT order_id) AS orders
FROM all_orders GROUP BY submitted_yyyy_mm ORDER BY submitted_yyyy_mm ASC NULLS FIRST"""
)

ORDER_TOTALS = _with(
    f"""SELECT order_id, count(*) AS line_count, CAST(sum(product_quantity) AS BIGINT) AS units,
  CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS amount
FROM all_items WHERE order_id IS NOT NULL GROUP BY order_id"""
)

MONTHLY_SALES_BY_STATE = _with(
    f"""SELECT submitted_yyyy_mm, shipping_address_state, count(*) AS line_count,
  count(DISTINCT order_id) AS order_count, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS revenue
FROM all_items GROUP BY submitted_yyyy_mm, shipping_address_state"""
)

REP_SALES_BY_MONTH = _with(
    f"""SELECT sales_rep_id, submitted_yyyy_mm, count(*) AS line_count, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS revenue
FROM all_items GROUP BY sales_rep_id, submitted_yyyy_mm"""
)

SALES_BY_COLOR_SIZE = _with(
    f"""SELECT p.color, p.size, count(*) AS line_count, CAST(sum(i.product_quantity) AS BIGINT) AS units,
  CAST(sum(CAST(i.product_quantity AS DECIMAL(10,0)) * i.product_sold_price) AS DECIMAL(38,2)) AS revenue
FROM all_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.color, p.size"""
)

_PRODUCT_REVENUE = f"""SELECT product_id, count(*) AS line_count, CAST(sum(product_quantity) AS BIGINT) AS units,
  CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS revenue,
  sum(CASE WHEN {_AMOUNT} IS NOT NULL THEN product_quantity END) AS priced_units
FROM all_items WHERE product_id IS NOT NULL GROUP BY product_id"""

PRODUCT_SALES_SUMMARY = _with(
    f"""SELECT r.product_id, r.line_count, r.units, r.revenue, lp.list_price,
  CAST(r.revenue - lp.list_price * CAST(r.priced_units AS DECIMAL(20,0)) AS DECIMAL(38,2)) AS profit
FROM ({_PRODUCT_REVENUE}) r
LEFT JOIN (SELECT product_id, min(TRY_CAST(price AS DECIMAL(10,2))) AS list_price FROM products GROUP BY product_id) lp
  ON r.product_id = lp.product_id"""
)

TOP_PRODUCTS_BY_REVENUE = _with(
    f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue
FROM ({_PRODUCT_REVENUE}) WHERE revenue IS NOT NULL ORDER BY revenue DESC, product_id LIMIT 10"""
)

FREQUENTLY_BOUGHT_WITH = _with(
    """, baskets AS (
  SELECT DISTINCT order_id, product_id FROM all_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, partner_id, orders_together,
  (SELECT count(*) FROM baskets b WHERE b.product_id = pairs.product_id) AS product_orders,
  CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id) AS INTEGER) AS position
FROM pairs QUALIFY position <= 10"""
)

_LATEST_DELIVERIES = """, deliveries AS (
  SELECT order_id, ingest_file_name, NULL AS arrived_at,
    CASE fmt WHEN 'fixed' THEN 0 WHEN 'tab' THEN 1 ELSE 2 END AS age FROM landed
  UNION ALL SELECT order_id, ingest_file_name, arrived_at, 3 FROM feed_orders
),
latest AS (
  SELECT order_id, ingest_file_name FROM deliveries WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY age DESC, arrived_at DESC NULLS LAST, ingest_file_name DESC) = 1
)"""

LATEST_ORDER_LINES = _with(
    f"""{_LATEST_DELIVERIES}
SELECT i.order_id, product_id, product_quantity, product_sold_price, i.ingest_file_name
FROM all_items i LEFT JOIN latest l ON i.order_id = l.order_id
WHERE i.order_id IS NULL OR i.ingest_file_name = l.ingest_file_name"""
)

REFRESH_SALES_BY_MONTH = _with(
    f"""{_LATEST_DELIVERIES}
SELECT submitted_yyyy_mm, count(*) AS line_count, count(DISTINCT i.order_id) AS order_count,
  CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS revenue
FROM all_items i LEFT JOIN latest l ON i.order_id = l.order_id
WHERE i.order_id IS NULL OR i.ingest_file_name = l.ingest_file_name GROUP BY submitted_yyyy_mm"""
)

CUSTOMER_SESSIONS = """WITH known AS (SELECT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
cut AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 24 HOURS, true) AS starts FROM known
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM cut
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
  coalesce(len(list_filter(list(ts) FILTER (event_type = 'click'), lambda x:
    x > min(ts) FILTER (event_type = 'view') AND x < max(ts) FILTER (event_type = 'purchase'))) > 0, false) AS converted
FROM numbered GROUP BY user_id, session"""

ORPHAN_LINE_ITEMS = _with(
    """SELECT order_id, product_id, ingest_file_name FROM all_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)"""
)

ORDERS_UNKNOWN_REP = _with(
    """SELECT order_id, sales_rep_id, submitted_yyyy_mm, ingest_file_name FROM all_orders o
WHERE NOT EXISTS (SELECT 1 FROM reps r WHERE r.sales_rep_id = o.sales_rep_id)"""
)

ORDERS_WITHOUT_LINES = _with(
    """SELECT order_id, count(*) AS order_rows FROM all_orders o
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM all_items i WHERE i.order_id = o.order_id)
GROUP BY order_id"""
)

REP_SSN_CONFLICTS = _with(
    """SELECT sales_rep_id, count(*) AS rep_rows, count(DISTINCT sales_rep_ssn) AS ssn_values,
  count(DISTINCT _error_ssn_format) > 1 AS both_formats
FROM reps WHERE sales_rep_id IS NOT NULL GROUP BY sales_rep_id
HAVING count(DISTINCT _error_ssn_format) > 1 OR count(DISTINCT sales_rep_ssn) > 1"""
)

DUPLICATE_LINES = _with(
    f"""SELECT order_id, product_id, product_quantity, product_sold_price, count(*) AS occurrences,
  count(DISTINCT ingest_file_name) AS files
FROM landed GROUP BY {", ".join(ORDER_FIELDS)} HAVING count(*) > 1"""
)

QUARANTINE_BAD_BATCH_LINES = _with(
    f"""SELECT line_id, reason, ingest_file_name AS file_name FROM (
  SELECT line_id, ingest_file_name, unnest([
    CASE WHEN fmt = 'fixed' AND length(record) < 409 THEN 'short_line' END,
    CASE WHEN submitted_at IS NULL OR NOT regexp_full_match(submitted_at, '[0-9]{{10}}') THEN 'bad_time' END,
    CASE WHEN product_quantity IS NOT NULL AND {_whole_int('product_quantity')} IS NULL THEN 'bad_quantity' END,
    CASE WHEN product_sold_price IS NOT NULL AND {_price('product_sold_price')} IS NULL THEN 'bad_price' END,
    CASE WHEN (sales_rep_zip IS NOT NULL AND NOT regexp_full_match(sales_rep_zip, '[0-9]{{5}}'))
          OR (shipping_address_zip IS NOT NULL AND NOT regexp_full_match(shipping_address_zip, '[0-9]{{5}}')) THEN 'bad_zip' END,
    CASE WHEN order_id IS NULL THEN 'no_order_id' END]) AS reason
  FROM landed) WHERE reason IS NOT NULL"""
)

LATE_ORDERS_BY_MONTH = _with(
    """SELECT submitted_yyyy_mm, count(*) AS late_orders,
  CAST(max(floor((epoch_us(arrived_at) - epoch_us(submitted_at)) / 86400000000)) AS INTEGER) AS max_delay_days
FROM feed_orders WHERE submitted_at < TIMESTAMP '2020-01-01 00:00:00' GROUP BY submitted_yyyy_mm"""
)

FEED_ARRIVAL_LAG = _with(
    """SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS files,
  CAST(max(floor((epoch_us(arrived_at) - epoch_us(submitted_at)) / 1000000)) AS BIGINT) AS max_lag_seconds,
  count(*) FILTER (WHERE floor((epoch_us(arrived_at) - epoch_us(submitted_at)) / 1000000) > 3600) AS late_files
FROM feed_orders WHERE submitted_at IS NOT NULL GROUP BY 1"""
)


def _per_column(check: str, predicate: str, columns) -> str:
    parts = [
        f"SELECT '{check}' AS \"check\", '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {predicate.format(c=c)}) AS BIGINT) AS observed, "
        f"CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE {predicate.format(c=c)}) = 0 AS passed FROM landed"
        for c in columns
    ]
    return _with("\nUNION ALL ".join(parts))


CHECK_TRIMMED = _per_column("trimmed", "{c} <> trim({c})", ORDER_FIELDS)
CHECK_NO_EMPTY = _per_column("no_empty", "trim({c}) = ''", ORDER_FIELDS)
CHECK_NO_NULL_TEXT = _per_column("no_null_text", "trim({c}) = 'null'", ORDER_FIELDS)

_LENGTHS = {
    "submitted_at": "10",
    "order_id": "36",
    "customer_id": "36",
    "sales_rep_id": "36",
    "product_id": "36",
    "sales_rep_ssn": "9, 11",
    "sales_rep_state": "2",
    "sales_rep_zip": "5",
    "shipping_address_zip": "5",
}

CHECK_FIELD_LENGTHS = _with(
    "\nUNION ALL ".join(
        f"SELECT 'length' AS \"check\", '{c}' AS \"column\", CAST(count(*) FILTER (WHERE length({c}) NOT IN ({lens})) AS BIGINT) AS observed, "
        f"CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE length({c}) NOT IN ({lens})) = 0 AS passed FROM landed"
        for c, lens in _LENGTHS.items()
    )
)

CHECK_LINEAGE_FILE = _with(
    "\nUNION ALL ".join(
        f"SELECT 'lineage_file' AS \"check\", '{y}' AS \"column\", "
        f"CAST(count(*) FILTER (WHERE year({_epoch('submitted_at')}) = {y} AND NOT ends_with(ingest_file_name, '{sfx}')) AS BIGINT) AS observed, "
        f"CAST(0 AS BIGINT) AS expected, "
        f"count(*) FILTER (WHERE year({_epoch('submitted_at')}) = {y} AND NOT ends_with(ingest_file_name, '{sfx}')) = 0 AS passed FROM landed"
        for y, sfx in ((2017, "2017.txt"), (2018, "2018.csv"), (2019, "2019.csv"))
    )
)


def _rule_rows() -> str:
    hygiene = {"trimmed": "{c} <> trim({c})", "no_empty": "trim({c}) = ''", "no_null_text": "trim({c}) = 'null'"}
    counts = []
    for c in ORDER_FIELDS:
        for rule, pred in hygiene.items():
            counts.append(f"count(*) FILTER (WHERE {pred.format(c=c)}) AS \"{rule}__{c}\"")
    for c, lens in _LENGTHS.items():
        counts.append(f"count(*) FILTER (WHERE length({c}) NOT IN ({lens})) AS \"length__{c}\"")
    rows = []
    for c in ORDER_FIELDS:
        for rule in hygiene:
            n = f'"{rule}__{c}"'
            rows.append(f"SELECT '{rule}' AS rule, '{c}' AS \"column\", CASE WHEN {n} = 0 THEN 'passed' ELSE 'failed' END AS status, CAST({n} AS BIGINT) AS observed FROM w")
    for c in _LENGTHS:
        ok = " AND ".join(f'"{r}__{c}" = 0' for r in hygiene)
        n = f'"length__{c}"'
        rows.append(
            f"SELECT 'length' AS rule, '{c}' AS \"column\", CASE WHEN NOT ({ok}) THEN 'skipped' WHEN {n} = 0 THEN 'passed' ELSE 'failed' END AS status, "
            f"CASE WHEN {ok} THEN CAST({n} AS BIGINT) END AS observed FROM w"
        )
    return f"WITH {BASE_CTES.strip()},\nw AS (SELECT {', '.join(counts)} FROM landed)\n" + "\nUNION ALL ".join(rows)


RUN_LANDING_CHECKS = _rule_rows()

CHECK_FAILED_PARSES = _with(
    "\nUNION ALL ".join(
        f"SELECT 'not_null' AS \"check\", '{t}.{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS observed, "
        f"CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {src}"
        for t, c, src in (
            ("orders", "submitted_at", "all_orders"),
            ("orders", "submitted_yyyy_mm", "all_orders"),
            ("orders", "shipping_address_zip", "all_orders"),
            ("line_items", "product_quantity", "all_items"),
            ("line_items", "product_sold_price", "all_items"),
            ("sales_reps", "sales_rep_ssn", "reps"),
            ("sales_reps", "sales_rep_zip", "reps"),
        )
    )
)

CHECK_PRODUCT_EXTREMES = _with(
    "\nUNION ALL ".join(
        f"SELECT '{fn}' AS \"check\", '{c}' AS \"column\", {fn}({c}) AS observed, CAST({v} AS DOUBLE) AS expected, "
        f"coalesce({fn}({c}) = {v}, false) AS passed FROM products"
        for fn, c, v in (("min", "color_adj", "1.0"), ("max", "color_adj", "1.1"), ("min", "size_adj", "0.9"), ("max", "size_adj", "1.0"))
    )
)

CHECK_MONTH_PARTITIONS = _with(
    """SELECT coalesce(w.month, p.month) AS month, coalesce(p.order_rows, 0) AS order_rows,
  w.month IS NOT NULL AS in_range, w.month IS NOT NULL AND coalesce(p.order_rows, 0) > 0 AS passed
FROM (SELECT strftime(m, '%Y-%m') AS month FROM range(DATE '2017-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) t(m)) w
FULL OUTER JOIN (SELECT submitted_yyyy_mm AS month, count(*) AS order_rows FROM batch_orders GROUP BY 1) p
  ON w.month IS NOT DISTINCT FROM p.month"""
)

STREAMING_ORDERS_BY_STATE = _with(
    "SELECT shipping_address_state, count(*) AS count FROM feed_orders GROUP BY shipping_address_state"
)

STREAMING_MONTHLY_SALES = _with(
    f"""SELECT submitted_yyyy_mm, count(*) AS line_count, CAST(sum({_AMOUNT}) AS DECIMAL(38,2)) AS revenue
FROM feed_items GROUP BY submitted_yyyy_mm"""
)

QUARANTINE_BAD_FEED_FILES = _with(
    "SELECT file_name, arrived_at, CAST(length(payload) AS INTEGER) AS payload_chars FROM feed_docs WHERE NOT valid"
)

DEDUPE_REDELIVERED_ORDERS = _with(
    """SELECT order_id, file_name, arrived_at FROM (
  SELECT doc->>'$.orderId' AS order_id, file_name, arrived_at,
    row_number() OVER (PARTITION BY doc->>'$.orderId' ORDER BY arrived_at, file_name) AS rn
  FROM feed_docs WHERE valid AND doc->>'$.orderId' IS NOT NULL) WHERE rn = 1"""
)

UPSERT_STREAMED_ORDERS = _with(
    """SELECT order_id, customer_id, sales_rep_id, shipping_address_attention, shipping_address_address,
  shipping_address_city, shipping_address_state, shipping_address_zip, submitted_at, submitted_yyyy_mm,
  ingest_file_name, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, ingest_file_name DESC) AS rn,
    count(*) OVER (PARTITION BY order_id) AS versions
  FROM feed_orders WHERE order_id IS NOT NULL) WHERE rn = 1"""
)

DIFF_TABLES = _with(
    """SELECT 'missing' AS side, order_id, product_id, product_quantity, product_sold_price, CAST(0 AS BIGINT) AS copies
FROM feed_items WHERE false"""
)

_REP_HISTORY = f"""SELECT sales_rep_id, sales_rep_first_name, sales_rep_last_name, sales_rep_address, sales_rep_city,
  sales_rep_state, sales_rep_zip, sales_rep_ssn, valid_from,
  lead(valid_from) OVER w AS valid_to,
  row_number() OVER w = count(*) OVER (PARTITION BY sales_rep_id) AS is_current
FROM (
  SELECT sales_rep_id, sales_rep_first_name, sales_rep_last_name, sales_rep_address, sales_rep_city, sales_rep_state,
    {_digits_int('sales_rep_zip')} AS sales_rep_zip, {_ssn('sales_rep_ssn')} AS sales_rep_ssn,
    min({_epoch('submitted_at')}) AS valid_from
  FROM landed WHERE sales_rep_id IS NOT NULL AND {_epoch('submitted_at')} IS NOT NULL
  GROUP BY ALL)
WINDOW w AS (PARTITION BY sales_rep_id ORDER BY valid_from, sales_rep_first_name NULLS FIRST, sales_rep_last_name NULLS FIRST,
  sales_rep_address NULLS FIRST, sales_rep_city NULLS FIRST, sales_rep_state NULLS FIRST, sales_rep_zip NULLS FIRST,
  sales_rep_ssn NULLS FIRST)"""

SALES_REP_HISTORY = _with(_REP_HISTORY)

# Every time a rep's records change, also back to what they said before.
_REP_PERIODS = f"""SELECT sales_rep_id, version, submitted AS valid_from,
  lead(submitted) OVER (PARTITION BY sales_rep_id ORDER BY submitted) AS valid_to
FROM (
  SELECT *, lag(version) OVER (PARTITION BY sales_rep_id ORDER BY submitted) AS before
  FROM (
    SELECT sales_rep_id, submitted, version
    FROM (
      SELECT sales_rep_id, {_epoch('submitted_at')} AS submitted, {{
        'first_name': sales_rep_first_name, 'last_name': sales_rep_last_name, 'address': sales_rep_address,
        'city': sales_rep_city, 'state': sales_rep_state,
        'zip': {_digits_int('sales_rep_zip')}, 'ssn': {_ssn('sales_rep_ssn')}}} AS version
      FROM landed WHERE sales_rep_id IS NOT NULL)
    WHERE submitted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sales_rep_id, submitted ORDER BY
      version.first_name DESC NULLS LAST, version.last_name DESC NULLS LAST, version.address DESC NULLS LAST,
      version.city DESC NULLS LAST, version.state DESC NULLS LAST, version.zip DESC NULLS LAST,
      version.ssn DESC NULLS LAST) = 1))
WHERE before IS NULL OR version IS DISTINCT FROM before"""

ORDERS_WITH_REP_AS_OF = _with(
    f"""SELECT o.order_id, o.sales_rep_id, o.submitted_at, h.version.first_name AS sales_rep_first_name,
  h.version.last_name AS sales_rep_last_name, h.version.city AS sales_rep_city, h.version.state AS sales_rep_state,
  h.valid_from, o.ingest_file_name
FROM all_orders o LEFT JOIN ({_REP_PERIODS}) h
  ON h.sales_rep_id = o.sales_rep_id AND h.valid_from <= o.submitted_at
  AND (h.valid_to IS NULL OR o.submitted_at < h.valid_to)"""
)

# Query name -> reference SQL, for the jobs that have one.
BY_QUERY = {
    "read_fixed_width": READ_FIXED_WIDTH,
    "read_tab_delimited": READ_TAB_DELIMITED,
    "read_comma_delimited": READ_COMMA_DELIMITED,
    "read_product_xml": READ_PRODUCT_XML,
    "read_order_json": READ_ORDER_JSON,
    "load_products": LOAD_PRODUCTS,
    "product_line_items": PRODUCT_LINE_ITEMS,
    "orders_by_state": ORDERS_BY_STATE,
    "sold_price_stats": SOLD_PRICE_STATS,
    "top_rep_by_profit": TOP_REP_BY_PROFIT,
    "top_rep_name_by_profit": TOP_REP_NAME_BY_PROFIT,
    "profit_by_rep": PROFIT_BY_REP,
    "state_profit": STATE_PROFIT,
    "sold_price_stats_by_group": SOLD_PRICE_STATS_BY_GROUP,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH,
    "customer_retention": CUSTOMER_RETENTION,
    "orders_by_month": ORDERS_BY_MONTH,
    "order_totals": ORDER_TOTALS,
    "monthly_sales_by_state": MONTHLY_SALES_BY_STATE,
    "rep_sales_by_month": REP_SALES_BY_MONTH,
    "sales_by_color_size": SALES_BY_COLOR_SIZE,
    "product_sales_summary": PRODUCT_SALES_SUMMARY,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE,
    "frequently_bought_with": FREQUENTLY_BOUGHT_WITH,
    "latest_order_lines": LATEST_ORDER_LINES,
    "repair_orders": REPAIR_ORDERS,
    "refresh_sales_by_month": REFRESH_SALES_BY_MONTH,
    "customer_sessions": CUSTOMER_SESSIONS,
    "orphan_line_items": ORPHAN_LINE_ITEMS,
    "orders_unknown_rep": ORDERS_UNKNOWN_REP,
    "orders_without_lines": ORDERS_WITHOUT_LINES,
    "rep_ssn_conflicts": REP_SSN_CONFLICTS,
    "duplicate_lines": DUPLICATE_LINES,
    "quarantine_bad_batch_lines": QUARANTINE_BAD_BATCH_LINES,
    "late_orders_by_month": LATE_ORDERS_BY_MONTH,
    "feed_arrival_lag": FEED_ARRIVAL_LAG,
    "check_trimmed": CHECK_TRIMMED,
    "check_no_empty": CHECK_NO_EMPTY,
    "check_no_null_text": CHECK_NO_NULL_TEXT,
    "check_field_lengths": CHECK_FIELD_LENGTHS,
    "check_lineage_file": CHECK_LINEAGE_FILE,
    "run_landing_checks": RUN_LANDING_CHECKS,
    "check_failed_parses": CHECK_FAILED_PARSES,
    "check_product_extremes": CHECK_PRODUCT_EXTREMES,
    "check_month_partitions": CHECK_MONTH_PARTITIONS,
    "sales_rep_history": SALES_REP_HISTORY,
    "orders_with_rep_as_of": ORDERS_WITH_REP_AS_OF,
    "streaming_orders_by_state": STREAMING_ORDERS_BY_STATE,
    "streaming_monthly_sales": STREAMING_MONTHLY_SALES,
    "quarantine_bad_feed_files": QUARANTINE_BAD_FEED_FILES,
    "dedupe_redelivered_orders": DEDUPE_REDELIVERED_ORDERS,
    "upsert_streamed_orders": UPSERT_STREAMED_ORDERS,
    "diff_tables": DIFF_TABLES,
}
