"""DuckDB SQL reference queries for the jobs in ``examples``."""

from tillwise.operators.features import FEATURES
from tillwise.plans.scores_sql import (
    RFM,
    build_rfm_scores_sql,
    z_score_sql,
    elapsed_days_sql,
)
from tillwise.plans.transactions_sql import LINES, REFERENCE_TIME

_NAMES = ", ".join(FEATURES)
_FILLED = ", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in FEATURES)


def build_features_sql(lines: str) -> str:
    """Build the churn feature SQL for invoice lines with an ``as_of`` reference time column.

    Ratios use integer operands so that equal quotients tie exactly.
    """
    return f"""(
    SELECT as_of, customer_id,
           frequency AS total_orders,
           monetary::DOUBLE AS total_revenue,
           total_items,
           unique_products,
           (prices * 10000)::HUGEINT / (lines * 10000) AS avg_unit_price,
           (monetary * 10000)::HUGEINT / nullif(frequency * 10000, 0) AS avg_order_value,
           total_items / nullif(frequency, 0) AS avg_basket_size,
           {elapsed_days_sql("first_purchase", "as_of")} AS tenure_days,
           recency AS recency_days,
           30 * frequency / nullif(tenure_days + 30, 0) AS orders_per_month,
           weekend_lines / lines AS weekend_ratio,
           recent::DOUBLE AS recent_revenue,
           earlier::DOUBLE AS prior_revenue,
           (recent * 10000)::HUGEINT / ((earlier + 1) * 10000)::HUGEINT AS revenue_trend,
           recency_score, frequency_score, monetary_score, rfm_score,
           first_purchase, last_purchase, is_churned
    FROM {build_rfm_scores_sql(lines, "as_of", "as_of")} JOIN (
        SELECT as_of, customer_id,
               count(*) AS lines,
               count(*) FILTER (isodow(invoice_ts) >= 6) AS weekend_lines,
               count(DISTINCT stock_code) AS unique_products,
               sum(quantity)::BIGINT AS total_items,
               sum(unit_price) AS prices,
               sum(if(invoice_ts >= as_of - INTERVAL 90 DAY, revenue, 0)) AS recent,
               sum(if(invoice_ts < as_of - INTERVAL 90 DAY, revenue, 0)) AS earlier,
               min(invoice_ts) AS first_purchase
        FROM {lines} GROUP BY ALL
    ) USING (as_of, customer_id))"""


CUSTOMER_TOTALS = f"""
SELECT customer_id,
       sum(revenue)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_items,
       avg(unit_price) AS avg_unit_price,
       avg(if(isodow(invoice_ts) >= 6, 1, 0)) AS weekend_ratio,
       sum(if(is_recent, revenue, 0))::DOUBLE AS recent_revenue,
       sum(if(NOT is_recent, revenue, 0))::DOUBLE AS prior_revenue,
       min(invoice_ts) AS first_purchase,
       max(invoice_ts) AS last_purchase,
       count(DISTINCT invoice_no) AS total_orders,
       count(DISTINCT stock_code) AS unique_products
FROM (SELECT *, invoice_ts >= {REFERENCE_TIME} - INTERVAL 90 DAY AS is_recent FROM {LINES})
GROUP BY customer_id
"""

CHURN_FEATURES = f"""
SELECT * EXCLUDE (as_of) FROM {build_features_sql(f"(SELECT *, {REFERENCE_TIME} AS as_of FROM {LINES})")}
"""

FEATURE_MATRIX = f"SELECT customer_id, {_FILLED}, is_churned FROM ({CHURN_FEATURES})"

FEATURE_VALUES = (
    f"(UNPIVOT ({FEATURE_MATRIX}) ON {_NAMES} INTO NAME feature VALUE value)"
)

STRATIFIED_FOLDS = f"""
WITH shuffled AS (
    SELECT customer_id, is_churned, md5('42:' || customer_id) AS lot,
           ceil(count(*) OVER () / 4) AS test_size,
           floor(test_size * sum(is_churned) OVER () / count(*) OVER () + 0.5) AS test_churned
    FROM {RFM}
), divided AS (
    SELECT *, if(row_number() OVER (PARTITION BY is_churned ORDER BY lot)
                 <= if(is_churned = 1, test_churned, test_size - test_churned),
                 'test', 'train') AS split
    FROM shuffled
)
SELECT customer_id, is_churned, split,
       if(split = 'train',
          (row_number() OVER (PARTITION BY split ORDER BY is_churned, lot) - 1) % 5,
          NULL)::INT AS fold
FROM divided
"""

STRATIFIED_SPLIT = f"SELECT * EXCLUDE (fold) FROM ({STRATIFIED_FOLDS})"

SPLIT_SUMMARY = f"""
SELECT split, count(customer_id) AS customers, count(*) FILTER (is_churned = 1) AS churned,
       100 * churned / nullif(customers, 0) AS churn_pct,
       if(split = 'train', customers / nullif(2 * (customers - churned), 0), NULL) AS active_weight,
       if(split = 'train', customers / nullif(2 * churned, 0), NULL) AS churned_weight,
       if(split = 'train', (customers - churned) / nullif(churned, 0), NULL) AS boost_weight
FROM (SELECT unnest(['train', 'test']) AS split) LEFT JOIN ({STRATIFIED_SPLIT}) USING (split)
GROUP BY split
"""

_TRAINING = "split = 'train'"
_SCALED = ", ".join(f"{z_score_sql(name, _TRAINING)} AS {name}" for name in FEATURES)

SCALED_FEATURE_MATRIX = f"""
SELECT customer_id, is_churned, split, {_SCALED}
FROM ({FEATURE_MATRIX}) JOIN ({STRATIFIED_SPLIT}) USING (customer_id, is_churned)
"""

# Compute AUC from the rank sum of churned rows (Mann-Whitney U), using average ranks for ties.
FEATURE_LEAKAGE_AUDIT = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM {FEATURE_VALUES}
), classes AS (
    SELECT feature,
           avg(value) FILTER (is_churned = 0) AS mean_active,
           avg(value) FILTER (is_churned = 1) AS mean_churned,
           count(*) FILTER (is_churned = 0) AS active,
           count(*) FILTER (is_churned = 1) AS churned,
           sum(mean_rank) FILTER (is_churned = 1) AS rank_sum
    FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN ranked USING (feature) GROUP BY ALL
)
SELECT feature, mean_active, mean_churned,
       (rank_sum - churned * (churned + 1) / 2) / nullif(churned * active, 0) AS auc,
       greatest(auc, 1 - auc) AS separation
FROM classes
"""

_LINES_BY_CUTOFF = f"""(
    SELECT * FROM {LINES}
    JOIN (SELECT {REFERENCE_TIME} - to_days(unnest([180, 90])) AS as_of) ON invoice_ts < as_of)"""

CHURN_BACKTEST_EXAMPLES = f"""
SELECT as_of AS cutoff, customer_id, {_NAMES},
       (NOT EXISTS (
           SELECT 1 FROM {LINES} AS later
           WHERE later.customer_id = known.customer_id
             AND invoice_ts >= as_of AND invoice_ts < as_of + INTERVAL 90 DAY
       ))::INT AS will_churn
FROM {build_features_sql(_LINES_BY_CUTOFF)} AS known
"""
