"""DuckDB SQL batch reference queries for the final results of the jobs in ``live``."""

from tillwise.plans.examples_sql import CHURN_FEATURES
from tillwise.plans.models_sql import SCORE_WITH_STORED_MODELS
from tillwise.plans.scores_sql import RFM, elapsed_days_sql
from tillwise.plans.segmentation_sql import ASSIGN_STORED_SEGMENTS
from tillwise.plans.transactions_sql import (
    ALL_LINES,
    FEED_LINES,
    IS_CANCELLED,
    IS_CLEAN,
    LINES,
    REFERENCE_TIME,
    REVENUE,
)

MERGE_CUSTOMER_TOTALS = f"""
SELECT customer_id,
       count(DISTINCT invoice_no) AS total_orders,
       sum(revenue)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_items,
       count(DISTINCT stock_code) AS unique_products,
       min(invoice_ts) AS first_purchase,
       max(invoice_ts) AS last_purchase,
       CASE count(message_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
       END AS status
FROM {ALL_LINES} GROUP BY customer_id
"""

STREAM_CLEAN_FEED = f"""
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue) FROM {FEED_LINES}
"""

STREAM_DAILY_INTAKE = f"""
SELECT invoice_ts::DATE AS sale_date,
       count(*) AS messages,
       count(*) FILTER (customer_id IS NULL) AS missing_customer,
       count(*) FILTER ({IS_CANCELLED}) AS cancelled,
       count(*) FILTER (sent_at > invoice_ts + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (is_clean) AS clean_lines,
       count(DISTINCT customer_id) FILTER (is_clean) AS customers,
       coalesce(sum({REVENUE}) FILTER (is_clean), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT *, {IS_CLEAN} AS is_clean FROM invoice_feed) GROUP BY ALL
"""

STREAM_CUSTOMER_RFM = f"""
SELECT customer_id, last_purchase, recency, frequency, monetary::DOUBLE AS monetary FROM {RFM}
"""

STREAM_CHURN_ALERTS = f"""
WITH silences AS (
    SELECT customer_id, invoice_ts AS last_purchase,
           invoice_ts + INTERVAL 91 DAY AS churned_at,
           lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS returned_at
    FROM {LINES} WHERE invoice_ts IS NOT NULL
)
SELECT * FROM (
    SELECT *, {elapsed_days_sql("last_purchase", f"coalesce(returned_at, {REFERENCE_TIME})")} AS days_away
    FROM silences
) WHERE days_away >= 91
"""

STREAM_WINBACKS = f"""
SELECT customer_id, last_purchase, monetary::DOUBLE AS past_revenue,
       min(invoice_ts) AS returned_at,
       {elapsed_days_sql("last_purchase", "min(invoice_ts)")} AS days_away,
       count(DISTINCT invoice_no) AS orders,
       sum(revenue)::DOUBLE AS revenue
FROM {FEED_LINES} JOIN {RFM} USING (customer_id)
WHERE is_churned = 1 AND invoice_ts >= {REFERENCE_TIME}
GROUP BY customer_id, last_purchase, monetary
"""

STREAM_CUSTOMER_PROFILES = f"""
WITH both_sources AS (
    FROM invoice_lines
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, sent_at) FROM (SELECT DISTINCT * FROM invoice_feed)
) FROM (
    WITH invoice_lines AS (FROM both_sources)
    SELECT customer_id, recency_days AS recency, total_orders AS frequency,
           total_revenue AS monetary, segment_label, probability AS churn_probability, country,
           avg_order_value
    FROM ({CHURN_FEATURES})
    LEFT JOIN (FROM ({ASSIGN_STORED_SEGMENTS}) WHERE model = 'four_way') USING (customer_id)
    LEFT JOIN (FROM ({SCORE_WITH_STORED_MODELS}) WHERE model = 'all_features') USING (customer_id)
    JOIN (
        SELECT DISTINCT ON (customer_id) customer_id, country FROM {LINES}
        ORDER BY invoice_ts DESC NULLS LAST, country DESC NULLS LAST
    ) USING (customer_id)
)
"""
