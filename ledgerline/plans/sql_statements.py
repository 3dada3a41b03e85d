"""The cleaning and reporting rules restated as plain SQL (DuckDB dialect).

These statements are a second, brute-force statement of what the Spark jobs
compute: ranks by ``row_number`` for medians and dedup, string rules spelled
out column by column. The tests run them in DuckDB over the same tables and
compare the results with the Spark jobs. They are never used to run jobs.

Each statement reads the tables ``customer_extract``, ``order_extract`` and
``product_catalog``; :func:`statement` prefixes the shared steps as CTEs.
"""

from __future__ import annotations

from ledgerline.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
# The whitespace Python's str.strip() removes, as an RE2 character class.
_WS = (r"\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}")


def _missing(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _clean_text(c: str) -> str:
    return f"NULLIF({_trim(_missing(c))}, '')"


def _date(c: str, signup: bool) -> str:
    t = _trim(_missing(c))
    forms = [("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
             ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
             ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%m-%d-%Y")]
    if signup:
        forms.append(("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"))
    parts = ", ".join(
        f"CASE WHEN regexp_full_match({t}, '{rx}') THEN CAST(try_strptime({t}, '{fmt}') AS DATE) END"
        for rx, fmt in forms)
    d = f"coalesce({parts})"
    return (f"CASE WHEN {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {d} END")


_AMOUNT_RX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_STATUS = """CASE lower({t})
      WHEN 'complete' THEN 'completed' WHEN 'completed' THEN 'completed' WHEN 'done' THEN 'completed'
      WHEN 'cancelled' THEN 'cancelled' WHEN 'canceled' THEN 'cancelled'
      WHEN 'refund' THEN 'refunded' WHEN 'refunded' THEN 'refunded'
      ELSE 'pending' END"""

CUSTOMER_FIELDS_SQL = f"""
SELECT line_no,
       {_missing('customer_id')} AS customer_id,
       {_clean_text('name')} AS name,
       NULLIF(lower({_trim(_missing('email'))}), '') AS email,
       coalesce({_clean_text('region')}, 'Unknown') AS region,
       {_date('signup_date', True)} AS signup_date,
       coalesce(contains(NULLIF(lower({_trim(_missing('email'))}), ''), '@')
                AND contains(split_part(NULLIF(lower({_trim(_missing('email'))}), ''), '@', -1), '.'),
                false) AS is_valid_email,
       loaded_at
FROM customer_extract
"""

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, name, email, region, signup_date, is_valid_email, line_no, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY signup_date DESC NULLS LAST, line_no DESC) AS rn
      FROM customer_fields) WHERE rn = 1
"""

DEDUP_LATEST_CUSTOMERS_SQL = f"""
SELECT customer_id, name, email, region, signup_date, line_no, loaded_at FROM (
  SELECT {_missing('customer_id')} AS customer_id, {_missing('name')} AS name,
         {_missing('email')} AS email, {_missing('region')} AS region,
         {_missing('signup_date')} AS signup_date, line_no, loaded_at,
         row_number() OVER (PARTITION BY {_missing('customer_id')}
                            ORDER BY {_date('signup_date', True)} DESC NULLS LAST,
                                     line_no DESC) AS rn
  FROM customer_extract) WHERE rn = 1
"""

ORDER_FIELDS_SQL = f"""
SELECT line_no,
       {_missing('order_id')} AS order_id,
       {_missing('customer_id')} AS customer_id,
       {_clean_text('product')} AS product,
       CASE WHEN regexp_full_match({_trim(_missing('amount'))}, '{_AMOUNT_RX}')
            THEN TRY_CAST({_trim(_missing('amount'))} AS DECIMAL(18,4)) END AS amount,
       {_date('order_date', False)} AS order_date,
       {_STATUS.format(t=_trim(_missing('status')))} AS status,
       strftime({_date('order_date', False)}, '%Y-%m') AS order_year_month,
       loaded_at
FROM order_extract
WHERE {_missing('order_id')} IS NOT NULL OR {_missing('customer_id')} IS NOT NULL
"""

# Exact median by ranks: the middle value, or the mean of the two middle values.
PRODUCT_MEDIAN_AMOUNTS_SQL = """
SELECT product, CAST(round((min(amount) + max(amount)) * 0.5, 4) AS DECIMAL(18,4)) AS median_amount
FROM (SELECT product, amount,
             row_number() OVER (PARTITION BY product ORDER BY amount) AS r,
             count(*) OVER (PARTITION BY product) AS n
      FROM order_fields WHERE product IS NOT NULL AND amount IS NOT NULL)
WHERE r IN ((n + 1) // 2, n // 2 + 1)
GROUP BY product
"""

PRODUCT_FILLED_SQL = """
SELECT f.*, coalesce(f.amount, m.median_amount) AS filled, m.median_amount AS product_median
FROM order_fields f LEFT JOIN product_median_amounts m ON f.product = m.product
"""

GLOBAL_MEDIAN_AMOUNT_SQL = """
SELECT (SELECT CAST(round((min(filled) + max(filled)) * 0.5, 4) AS DECIMAL(18,4))
        FROM (SELECT filled, row_number() OVER (ORDER BY filled) AS r,
                     count(*) OVER () AS n
              FROM product_filled WHERE filled IS NOT NULL)
        WHERE r IN ((n + 1) // 2, n // 2 + 1)) AS median_amount
"""

IMPUTE_AMOUNTS_SQL = """
SELECT line_no, coalesce(filled, (SELECT median_amount FROM global_median_amount)) AS amount,
       CASE WHEN amount IS NOT NULL THEN 'given'
            WHEN product_median IS NOT NULL THEN 'product_median'
            WHEN (SELECT median_amount FROM global_median_amount) IS NOT NULL THEN 'global_median'
            ELSE 'none' END AS amount_source
FROM product_filled
"""

CLEAN_ORDERS_SQL = """
SELECT f.order_id, f.customer_id, f.product, i.amount, f.order_date, f.status,
       f.order_year_month, f.line_no, f.loaded_at
FROM order_fields f JOIN impute_amounts i USING (line_no)
"""

CATALOG_SQL = f"""
SELECT {_missing('product_id')} AS product_id, {_missing('product_name')} AS product_name,
       {_missing('category')} AS category, {_missing('unit_price')} AS unit_price
FROM product_catalog
"""

JOIN_CUSTOMERS_SQL = """
SELECT o.*, c.name, c.email, c.region, c.signup_date, c.is_valid_email
FROM clean_orders o LEFT JOIN clean_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
"""

ENRICH_ORDERS_SQL = """
SELECT j.*, p.product_id, p.product_name, p.category, p.unit_price
FROM join_customers j LEFT JOIN catalog p ON j.product IS NOT DISTINCT FROM p.product_name
"""

JOIN_PRODUCTS_SQL = """
SELECT o.*, p.product_id, p.product_name, p.category, p.unit_price
FROM clean_orders o LEFT JOIN catalog p ON o.product IS NOT DISTINCT FROM p.product_name
"""

MONTHLY_REVENUE_SQL = """
SELECT order_year_month, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_revenue
FROM enrich_orders WHERE status = 'completed' AND order_year_month IS NOT NULL
GROUP BY order_year_month ORDER BY order_year_month
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, name, coalesce(region, 'Unknown') AS region,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_spend,
       coalesce(sum(amount), 0) AS exact_spend
FROM enrich_orders WHERE status = 'completed'
GROUP BY customer_id, name, coalesce(region, 'Unknown')
"""

REFERENCE_DATE_SQL = "SELECT max(order_date) AS reference_date FROM enrich_orders"

LAST_COMPLETED_ORDER_SQL = """
SELECT customer_id, max(order_date) AS last_completed_date
FROM enrich_orders WHERE status = 'completed' GROUP BY customer_id
"""

CHURN_FLAGS_SQL = """
SELECT ids.customer_id,
       NOT coalesce(l.last_completed_date >= (SELECT reference_date FROM reference_date) - INTERVAL 90 DAY,
                    false) AS churned
FROM (SELECT DISTINCT customer_id FROM clean_customers) ids
LEFT JOIN last_completed_order l ON ids.customer_id IS NOT DISTINCT FROM l.customer_id
"""

TOP_CUSTOMERS_SQL = """
SELECT s.customer_id, s.name, s.region, s.total_spend, coalesce(f.churned, true) AS churned
FROM (SELECT * FROM customer_spend ORDER BY exact_spend DESC, customer_id ASC NULLS LAST LIMIT 10) s
LEFT JOIN churn_flags f ON s.customer_id IS NOT DISTINCT FROM f.customer_id
ORDER BY s.exact_spend DESC, s.customer_id ASC NULLS LAST
"""

CATEGORY_PERFORMANCE_SQL = """
SELECT coalesce(category, 'Unknown') AS category,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS average_order_value,
       count(order_id) AS number_of_orders
FROM enrich_orders WHERE status = 'completed'
GROUP BY coalesce(category, 'Unknown')
ORDER BY coalesce(sum(amount), 0) DESC, category ASC
"""

REGION_CUSTOMER_COUNT_SQL = """
SELECT region, count(DISTINCT customer_id) AS number_of_customers
FROM clean_customers GROUP BY region
"""

REGION_ORDER_COUNT_SQL = """
SELECT coalesce(region, 'Unknown') AS region, count(order_id) AS number_of_orders
FROM enrich_orders GROUP BY coalesce(region, 'Unknown')
"""

REGION_REVENUE_SQL = """
SELECT coalesce(region, 'Unknown') AS region, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_revenue
FROM enrich_orders WHERE status = 'completed' GROUP BY coalesce(region, 'Unknown')
"""

REGIONAL_ANALYSIS_SQL = """
SELECT region,
       CAST(coalesce(c.number_of_customers, 0) AS BIGINT) AS number_of_customers,
       CAST(coalesce(o.number_of_orders, 0) AS BIGINT) AS number_of_orders,
       coalesce(r.total_revenue, 0.0) AS total_revenue,
       CASE WHEN coalesce(c.number_of_customers, 0) > 0
            THEN coalesce(r.total_revenue, 0.0) / c.number_of_customers ELSE 0.0 END
         AS average_revenue_per_customer
FROM region_customer_count c
FULL JOIN region_order_count o USING (region)
FULL JOIN region_revenue r USING (region)
ORDER BY region
"""

STATUS_DISTRIBUTION_SQL = """
SELECT status, count(*) AS order_rows, count(DISTINCT order_id) AS orders
FROM clean_orders GROUP BY status
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(*) AS order_rows,
       count(*) FILTER (WHERE status = 'completed') AS completed_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS DOUBLE) AS completed_spend,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean_orders GROUP BY customer_id
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT line_no, order_id, customer_id, status, amount, order_date FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)
"""

UNMATCHED_PRODUCT_NAMES_SQL = """
SELECT product, count(*) AS order_rows, count(*) FILTER (WHERE status = 'completed') AS completed_rows
FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM catalog p WHERE p.product_name IS NOT DISTINCT FROM o.product)
GROUP BY product
"""

DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT product_name, count(*) AS listings, list_sort(list(product_id)) AS product_ids
FROM catalog WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(*) > 1
"""

IMPUTATION_AUDIT_SQL = """
SELECT amount_source, count(*) AS order_rows FROM impute_amounts GROUP BY amount_source
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT order_year_month, coalesce(category, 'Unknown') AS category,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_revenue, count(order_id) AS number_of_orders
FROM enrich_orders WHERE status = 'completed' AND order_year_month IS NOT NULL
GROUP BY order_year_month, coalesce(category, 'Unknown')
"""

MONTHLY_REVENUE_BY_REGION_SQL = """
SELECT order_year_month, coalesce(region, 'Unknown') AS region,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_revenue, count(order_id) AS number_of_orders
FROM enrich_orders WHERE status = 'completed' AND order_year_month IS NOT NULL
GROUP BY order_year_month, coalesce(region, 'Unknown')
"""

TOP_CUSTOMERS_BY_REGION_SQL = """
SELECT region, rank, customer_id, name, total_spend FROM (
  SELECT *, row_number() OVER (PARTITION BY region
                               ORDER BY exact_spend DESC, customer_id ASC NULLS LAST) AS rank
  FROM customer_spend) WHERE rank <= 10
"""

CHURNED_CUSTOMERS_SQL = """
SELECT f.customer_id, c.name, c.region, l.last_completed_date
FROM churn_flags f
LEFT JOIN clean_customers c ON f.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN last_completed_order l ON f.customer_id IS NOT DISTINCT FROM l.customer_id
WHERE f.churned
"""

REGIONAL_CHURN_SUMMARY_SQL = """
SELECT c.region, count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT c.customer_id) FILTER (WHERE f.churned) AS churned_customers,
       CAST(count(DISTINCT c.customer_id) FILTER (WHERE f.churned) AS DOUBLE)
         / count(DISTINCT c.customer_id) AS churn_rate
FROM clean_customers c JOIN churn_flags f ON c.customer_id = f.customer_id
WHERE c.customer_id IS NOT NULL GROUP BY c.region
"""

CUSTOMER_VERSION_HISTORY_SQL = """
SELECT v.customer_id, v.versions, v.first_line_no, v.last_line_no, c.line_no AS kept_line_no,
       c.line_no = v.last_line_no AS kept_is_last
FROM (SELECT customer_id, count(*) AS versions, min(line_no) AS first_line_no,
             max(line_no) AS last_line_no
      FROM customer_fields WHERE customer_id IS NOT NULL GROUP BY customer_id
      HAVING count(*) > 1) v
LEFT JOIN clean_customers c ON v.customer_id = c.customer_id
"""

_LOST = (f"({_missing('order_id')} IS NULL AND {_missing('customer_id')} IS NULL)")
LOAD_BATCH_ACCOUNTING_SQL = f"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS rows_received,
       count(*) FILTER (WHERE {_LOST}) AS unrecoverable_rows,
       count(*) FILTER (WHERE NOT {_LOST} AND {_date('order_date', False)} IS NULL) AS unparsed_dates,
       count(*) FILTER (WHERE NOT {_LOST} AND (CASE WHEN regexp_full_match({_trim(_missing('amount'))}, '{_AMOUNT_RX}')
            THEN TRY_CAST({_trim(_missing('amount'))} AS DECIMAL(18,4)) END) IS NULL) AS missing_amounts
FROM order_extract GROUP BY CAST(timezone('UTC', loaded_at) AS DATE)
"""

ROW_ACCOUNTING_SQL = """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_extract) AS rows_before,
       (SELECT count(*) FROM clean_customers) AS rows_after,
       (SELECT count(*) FROM customer_extract) - (SELECT count(*) FROM clean_customers) AS rows_removed
UNION ALL
SELECT 'orders', (SELECT count(*) FROM order_extract), (SELECT count(*) FROM clean_orders),
       (SELECT count(*) FROM order_extract) - (SELECT count(*) FROM clean_orders)
"""

UNPARSED_DATE_COUNT_SQL = """
SELECT 'customers' AS table_name, count(*) FILTER (WHERE signup_date IS NULL) AS unparsed_dates
FROM customer_fields
UNION ALL
SELECT 'orders', count(*) FILTER (WHERE order_date IS NULL) FROM order_fields
"""

COHORT_RETENTION_SQL = """
WITH l AS (SELECT * FROM clean_orders WHERE status = 'completed' AND order_year_month IS NOT NULL
           AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(order_year_month) AS cohort_month FROM l GROUP BY customer_id)
SELECT cohort_month,
       date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(order_year_month || '-01' AS DATE)) AS months_after,
       any_value(n) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(n) AS retention,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_revenue
FROM l JOIN f USING (customer_id) JOIN (SELECT cohort_month, count(*) AS n FROM f GROUP BY cohort_month) USING (cohort_month)
GROUP BY cohort_month, order_year_month
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH m AS (SELECT customer_id, count(DISTINCT order_year_month) AS months FROM clean_orders
           WHERE status = 'completed' GROUP BY customer_id)
SELECT region, count(*) AS customers, count(*) FILTER (WHERE months >= 1) AS buyers,
       count(*) FILTER (WHERE months >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE months >= 2) / count(*) AS repeat_purchase_rate
FROM clean_customers LEFT JOIN m USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY region
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH b AS (
  SELECT c.customer_id, (SELECT max(order_date) FROM clean_orders) - max(o.order_date) AS recency_days,
         count(*) AS completed_rows, coalesce(sum(o.amount), 0) AS spend
  FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id
  WHERE o.status = 'completed' GROUP BY c.customer_id HAVING max(o.order_date) IS NOT NULL)
SELECT customer_id, recency_days, completed_rows, CAST(spend AS DOUBLE) AS completed_spend,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY completed_rows) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score
FROM b
"""

CATEGORY_CROSS_SELL_SQL = """
WITH b AS (SELECT DISTINCT customer_id, category FROM enrich_orders
           WHERE status = 'completed' AND customer_id IS NOT NULL AND category IS NOT NULL),
c AS (SELECT category, count(*) AS n FROM b GROUP BY category)
SELECT x.category AS category_a, y.category AS category_b, any_value(cx.n) AS customers_a,
       any_value(cy.n) AS customers_b, count(*) AS customers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM b) / (any_value(cx.n) * any_value(cy.n)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.category < y.category
JOIN c cx ON cx.category = x.category JOIN c cy ON cy.category = y.category
GROUP BY x.category, y.category
"""

REVENUE_OVERSTATEMENT_SQL = """
WITH l AS (
  SELECT o.order_year_month, o.amount,
         EXISTS (SELECT 1 FROM clean_orders n WHERE n.order_id = o.order_id AND n.line_no > o.line_no) AS superseded,
         greatest(1, (SELECT count(*) FROM catalog p WHERE p.product_name IS NOT DISTINCT FROM o.product)) AS k
  FROM clean_orders o WHERE status = 'completed' AND order_year_month IS NOT NULL)
SELECT order_year_month, CAST(coalesce(sum(k * amount), 0) AS DOUBLE) AS reported_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT superseded), 0) AS DOUBLE) AS net_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE superseded), 0) AS DOUBLE) AS superseded_revenue,
       CAST(coalesce(sum((k - 1) * amount), 0) AS DOUBLE) AS catalog_repeats
FROM l GROUP BY order_year_month
"""

LATE_LINE_SHARE_SQL = """
SELECT order_year_month, count(*) AS order_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - order_date > 30) AS late_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - order_date > 30) / count(*) AS late_share
FROM clean_orders WHERE order_date IS NOT NULL GROUP BY order_year_month
"""

UNREAD_VALUES_SQL = f"""
WITH t AS (
  SELECT 'customer_extract' AS table_name, 'signup_date' AS column_name, {_trim(_missing('r.signup_date'))} AS value,
         f.signup_date IS NOT NULL AS read, line_no
  FROM customer_extract r JOIN customer_fields f USING (line_no)
  UNION ALL SELECT 'order_extract', 'order_date', {_trim(_missing('r.order_date'))}, f.order_date IS NOT NULL, line_no
  FROM order_extract r JOIN order_fields f USING (line_no)
  UNION ALL SELECT 'order_extract', 'amount', {_trim(_missing('r.amount'))}, f.amount IS NOT NULL, line_no
  FROM order_extract r JOIN order_fields f USING (line_no)
  UNION ALL SELECT 'order_extract', 'status', lower({_trim(_missing('r.status'))}), f.status != 'pending'
         OR lower({_trim(_missing('r.status'))}) IN ('pending', 'in progress', 'processing', 'on hold'), line_no
  FROM order_extract r JOIN order_fields f USING (line_no))
SELECT table_name, column_name, value, count(*) AS rows_affected, min(line_no) AS first_line_no
FROM t WHERE value != '' AND NOT read GROUP BY ALL
"""

ORDER_STATUS_CHANGES_SQL = """
WITH lines AS (
  SELECT order_id, status, amount, CAST(loaded_at AS DATE) AS day,
         lag(status) OVER w AS from_status, lag(CAST(loaded_at AS DATE)) OVER w AS from_day
  FROM clean_orders WHERE order_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY line_no))
SELECT from_status, status AS to_status, count(*) AS changes, count(DISTINCT order_id) AS orders,
       avg(day - from_day) AS average_days, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_amount
FROM lines WHERE from_status != status GROUP BY ALL
"""

# Every record that had landed by then is ranked anew for each line.
REGIONAL_REVENUE_SHIFT_SQL = """
WITH known AS (
  SELECT o.line_no, c.region,
         row_number() OVER (PARTITION BY o.line_no ORDER BY c.signup_date DESC NULLS LAST, c.line_no DESC) AS rn
  FROM clean_orders o JOIN customer_fields c
    ON o.customer_id IS NOT DISTINCT FROM c.customer_id AND c.loaded_at <= o.loaded_at)
SELECT coalesce(k.region, 'Unknown') AS region_then, coalesce(c.region, 'Unknown') AS region_now,
       count(*) AS order_rows, CAST(coalesce(sum(o.amount), 0) AS DOUBLE) AS total_revenue
FROM clean_orders o LEFT JOIN (SELECT * FROM known WHERE rn = 1) k ON o.line_no = k.line_no
LEFT JOIN clean_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE o.status = 'completed' GROUP BY ALL
"""

# Compares every lost name with every listed one.
PRODUCT_NAME_REPAIR_SQL = f"""
WITH listed AS (SELECT DISTINCT product_name FROM catalog WHERE {_trim('product_name')} != ''),
lost AS (
  SELECT product, count(*) AS order_rows,
         CAST(coalesce(sum(amount) FILTER (status = 'completed'), 0) AS DOUBLE) AS completed_revenue
  FROM clean_orders WHERE product NOT IN (SELECT product_name FROM listed) GROUP BY product),
pairs AS (SELECT *, levenshtein(lower(product), lower({_trim('product_name')})) AS distance FROM lost, listed)
SELECT product, product_name, distance, order_rows, completed_revenue FROM pairs
WHERE distance <= 2 QUALIFY rank() OVER (PARTITION BY product ORDER BY distance) = 1
"""

# Shared steps, in dependency order.
_STEPS = {
    "customer_fields": CUSTOMER_FIELDS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "order_fields": ORDER_FIELDS_SQL,
    "product_median_amounts": PRODUCT_MEDIAN_AMOUNTS_SQL,
    "product_filled": PRODUCT_FILLED_SQL,
    "global_median_amount": GLOBAL_MEDIAN_AMOUNT_SQL,
    "impute_amounts": IMPUTE_AMOUNTS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "catalog": CATALOG_SQL,
    "join_customers": JOIN_CUSTOMERS_SQL,
    "enrich_orders": ENRICH_ORDERS_SQL,
    "customer_spend": CUSTOMER_SPEND_SQL,
    "reference_date": REFERENCE_DATE_SQL,
    "last_completed_order": LAST_COMPLETED_ORDER_SQL,
    "churn_flags": CHURN_FLAGS_SQL,
    "region_customer_count": REGION_CUSTOMER_COUNT_SQL,
    "region_order_count": REGION_ORDER_COUNT_SQL,
    "region_revenue": REGION_REVENUE_SQL,
}

_FINAL = {
    "customer_field_normalization":
        "SELECT line_no, customer_id, name, email, region, signup_date, is_valid_email "
        "FROM customer_fields",
    "clean_customers": "SELECT * FROM clean_customers",
    "dedup_latest_customers": DEDUP_LATEST_CUSTOMERS_SQL,
    "order_field_normalization":
        "SELECT line_no, order_id, customer_id, product, amount, order_date, status, "
        "order_year_month FROM order_fields",
    "product_median_amounts": "SELECT * FROM product_median_amounts",
    "global_median_amount": "SELECT * FROM global_median_amount",
    "impute_amounts": "SELECT * FROM impute_amounts",
    "clean_orders": "SELECT * FROM clean_orders",
    "join_customers": "SELECT * FROM join_customers",
    "join_products": JOIN_PRODUCTS_SQL,
    "enrich_orders": "SELECT * FROM enrich_orders",
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "customer_spend": "SELECT customer_id, name, region, total_spend FROM customer_spend",
    "reference_date": "SELECT * FROM reference_date",
    "last_completed_order": "SELECT * FROM last_completed_order",
    "churn_flags": "SELECT * FROM churn_flags",
    "top_customers": TOP_CUSTOMERS_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "region_customer_count": "SELECT * FROM region_customer_count",
    "region_order_count": "SELECT * FROM region_order_count",
    "region_revenue": "SELECT * FROM region_revenue",
    "regional_analysis": REGIONAL_ANALYSIS_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "unmatched_product_names": UNMATCHED_PRODUCT_NAMES_SQL,
    "duplicate_product_names": DUPLICATE_PRODUCT_NAMES_SQL,
    "imputation_audit": IMPUTATION_AUDIT_SQL,
    "monthly_revenue_by_category": MONTHLY_REVENUE_BY_CATEGORY_SQL,
    "monthly_revenue_by_region": MONTHLY_REVENUE_BY_REGION_SQL,
    "top_customers_by_region": TOP_CUSTOMERS_BY_REGION_SQL,
    "churned_customers": CHURNED_CUSTOMERS_SQL,
    "regional_churn_summary": REGIONAL_CHURN_SUMMARY_SQL,
    "customer_version_history": CUSTOMER_VERSION_HISTORY_SQL,
    "load_batch_accounting": LOAD_BATCH_ACCOUNTING_SQL,
    "row_accounting": ROW_ACCOUNTING_SQL,
    "unparsed_date_count": UNPARSED_DATE_COUNT_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "customer_value_scores": CUSTOMER_VALUE_SCORES_SQL,
    "category_cross_sell": CATEGORY_CROSS_SELL_SQL,
    "revenue_overstatement": REVENUE_OVERSTATEMENT_SQL,
    "late_line_share": LATE_LINE_SHARE_SQL,
    "unread_values": UNREAD_VALUES_SQL,
    "order_status_changes": ORDER_STATUS_CHANGES_SQL,
    "regional_revenue_shift": REGIONAL_REVENUE_SHIFT_SQL,
    "product_name_repair": PRODUCT_NAME_REPAIR_SQL,
}

STATEMENT_NAMES = tuple(_FINAL)


def statement(name: str) -> str:
    """A self-contained DuckDB statement for ``name``, shared steps inlined as CTEs."""
    body = _FINAL[name]
    ctes = ",\n".join(f"{step} AS ({sql})" for step, sql in _STEPS.items())
    own_steps = body.lstrip().startswith("WITH ")
    return f"WITH {ctes},\n{body.lstrip()[5:]}" if own_steps else f"WITH {ctes}\n{body}"
