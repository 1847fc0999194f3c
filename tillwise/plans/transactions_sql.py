"""DuckDB SQL reference queries for the jobs in ``transactions``."""

IS_CANCELLED = "coalesce(starts_with(invoice_no, 'C'), false)"
IS_CLEAN = f"""coalesce(
    customer_id IS NOT NULL AND NOT {IS_CANCELLED} AND quantity > 0 AND unit_price > 0, false)"""
REVENUE = "quantity * unit_price::DECIMAL(38, 4)"

LINES = f"(SELECT *, {REVENUE} AS revenue FROM invoice_lines WHERE {IS_CLEAN})"
FEED_LINES = (
    f"(SELECT DISTINCT *, {REVENUE} AS revenue FROM invoice_feed WHERE {IS_CLEAN})"
)
ALL_LINES = f"({LINES} UNION ALL BY NAME {FEED_LINES})"
REFERENCE_TIME = f"(SELECT max(invoice_ts) + INTERVAL 24 HOUR FROM {LINES})"

CLEAN_TRANSACTIONS = f"""
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue) FROM {LINES}
"""

TRANSACTION_PROFILE = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
       (SELECT count(*) FROM invoice_lines WHERE customer_id IS NULL) AS missing_customer_rows,
       count(*) AS clean_rows,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       min(invoice_ts)::DATE AS first_date,
       max(invoice_ts)::DATE AS last_date,
       max(invoice_ts) + INTERVAL 24 HOUR AS reference_time
FROM {LINES}
"""

CLEANING_FUNNEL = f"""
WITH judged AS (
    SELECT CASE WHEN customer_id IS NULL THEN 1
                WHEN {IS_CANCELLED} THEN 2
                WHEN quantity IS NULL OR quantity <= 0 THEN 3
                WHEN unit_price IS NULL OR unit_price <= 0 THEN 4
                ELSE 5 END AS verdict,
           {REVENUE} AS amount
    FROM invoice_lines
), rules(outcome, rule_no) AS (
    VALUES ('missing_customer', 1), ('cancelled', 2), ('bad_quantity', 3), ('bad_price', 4),
           ('kept', 5)
)
SELECT outcome, rule_no,
       (SELECT count(*) FROM judged WHERE verdict = rule_no) AS line_count,
       (SELECT coalesce(sum(amount), 0) FROM judged WHERE verdict = rule_no)::DOUBLE AS amount,
       (SELECT count(*) FROM judged WHERE verdict > least(rule_no, 4)) AS lines_left
FROM rules
"""

CUSTOMER_RETURN_RATE = f"""
WITH bought AS (
    SELECT customer_id, sum(quantity)::BIGINT AS bought_items FROM {LINES} GROUP BY ALL
), returned AS (
    SELECT customer_id, sum(abs(quantity)) AS items, count(DISTINCT invoice_no) AS invoices
    FROM invoice_lines WHERE {IS_CANCELLED} GROUP BY ALL
)
SELECT customer_id, bought_items,
       coalesce(items, 0)::BIGINT AS returned_items,
       coalesce(invoices, 0) AS cancelled_invoices,
       returned_items / bought_items AS return_rate
FROM bought LEFT JOIN returned USING (customer_id)
"""

SPEND_WITHOUT_OUTLIERS = f"""
WITH products AS (
    SELECT stock_code, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
    FROM {LINES} GROUP BY ALL
), flagged AS (
    SELECT *, coalesce(quantity NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), false)
              AS is_outlier
    FROM {LINES} LEFT JOIN products USING (stock_code)
)
SELECT customer_id,
       count(*) AS clean_lines,
       count(*) FILTER (is_outlier) AS outlier_lines,
       sum(revenue)::DOUBLE AS monetary,
       coalesce(sum(revenue) FILTER (NOT is_outlier), 0)::DOUBLE AS trimmed_monetary
FROM flagged GROUP BY ALL
"""

# The exact counts that approx_distinct_profile estimates.
EXACT_DISTINCT_PROFILE = f"""
WITH dated AS (
    SELECT *, date_trunc('month', invoice_ts)::DATE AS month
    FROM {LINES} WHERE invoice_ts IS NOT NULL
), windows AS (
    SELECT DISTINCT month AS month_start, unnest([1, 3]) AS window_months FROM dated
)
SELECT month_start, window_months,
       count(*) AS clean_lines,
       sum(revenue)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS orders,
       count(DISTINCT stock_code) AS products
FROM windows JOIN dated ON month <= month_start AND month > month_start - to_months(window_months)
GROUP BY ALL
"""
