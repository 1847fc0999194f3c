"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``reports``."""

from tillwise.operators.dashboard import PLAYBOOK
from tillwise.plans.segmentation_sql import SEGMENT_NAMES


def _above_threshold_sql(threshold: str) -> str:
    return f"coalesce(NOT isnan(churn_probability) AND churn_probability > {threshold}, false)"


# The left join keeps one row, with a null customer_id, for a view that matches no customers.
_VIEWS = f"""(
    SELECT *, {_above_threshold_sql("coalesce(churn_threshold, 0.5)")} AS at_risk
    FROM saved_filters LEFT JOIN customer_profiles
      ON (segments IS NULL OR list_contains(segments, segment_label))
     AND (countries IS NULL OR list_contains(countries, country))
     AND (min_revenue IS NULL OR monetary >= min_revenue)
     AND (max_revenue IS NULL OR monetary <= max_revenue))"""

_VOLUME = """count(customer_id) AS customers,
       coalesce(sum(monetary), 0)::DOUBLE AS total_revenue,
       avg(avg_order_value) AS avg_order_value"""
_RISK = """count(*) FILTER (at_risk) AS at_risk_customers,
       coalesce(sum(monetary) FILTER (at_risk), 0)::DOUBLE AS revenue_at_risk"""
_RISK_PCT = (
    "100 * count(*) FILTER (at_risk) / nullif(count(customer_id), 0) AS churn_risk_pct"
)

SEGMENT_SUMMARY = """
SELECT segment_label, count(*) AS customers,
       round_even(sum(10 * recency) / count(*), 0) / 10 AS avg_recency,
       round_even(sum(10 * frequency) / count(*), 0) / 10 AS avg_frequency,
       round_even((100 * sum(monetary))::HUGEINT / (10 * count(*)), 0) / 10 AS avg_monetary,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS pct
FROM customer_profiles WHERE segment_label IS NOT NULL GROUP BY segment_label
"""

SEGMENT_REPORT = f"""
WITH spend AS (
    SELECT segment_label, (monetary * 100)::DOUBLE AS cents FROM customer_profiles
), boxes AS (
    SELECT segment_label, list_position({SEGMENT_NAMES}, segment_label) AS place,
           quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.5) AS middle,
           quantile_cont(cents, 0.75) AS high
    FROM spend GROUP BY ALL
)
SELECT segment_label,
       if(place IS NULL, NULL, row_number() OVER (ORDER BY place NULLS LAST))::INT AS display_order,
       count(*) AS customers,
       least(low, min(cents) FILTER (cents >= low - 1.5 * (high - low))) / 100 AS whisker_low,
       low / 100 AS q1, middle / 100 AS median, high / 100 AS q3,
       greatest(high, max(cents) FILTER (cents <= high + 1.5 * (high - low))) / 100 AS whisker_high
FROM spend JOIN boxes USING (segment_label) GROUP BY segment_label, place, low, middle, high
"""

AT_RISK_CUSTOMERS = f"""
SELECT customer_id, segment_label, country, monetary::DOUBLE AS monetary, recency,
       churn_probability,
       row_number() OVER (PARTITION BY segment_label ORDER BY monetary DESC, customer_id)
           AS priority
FROM customer_profiles WHERE {_above_threshold_sql("0.5")}
"""

DASHBOARD_REPORT = f"""
SELECT filter_id, {_VOLUME}, {_RISK_PCT}, {_RISK} FROM {_VIEWS} GROUP BY filter_id
"""

FILTER_OPTIONS = """
WITH options(dimension, value) AS (
    SELECT 'segment', segment_label FROM customer_profiles
    UNION SELECT 'country', country FROM customer_profiles
    UNION SELECT 'revenue_min', '0'
    UNION SELECT 'revenue_max', coalesce(trunc(max(monetary)), 0)::BIGINT::VARCHAR
          FROM customer_profiles
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value)::INT AS sort_order
FROM options WHERE value IS NOT NULL
"""

FILTERED_CUSTOMERS = f"""
SELECT filter_id, customer_id, segment_label, country, recency, frequency,
       monetary::DOUBLE AS monetary, avg_order_value::DOUBLE AS avg_order_value
FROM {_VIEWS} WHERE customer_id IS NOT NULL
"""

SEGMENT_REVENUE = f"""
SELECT filter_id, segment_label, count(*) AS customers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY filter_id) AS share_pct,
       sum(monetary)::DOUBLE AS total_revenue, avg(monetary) AS avg_revenue,
       row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, segment_label)::INT
           AS size_rank
FROM {_VIEWS} WHERE segment_label IS NOT NULL GROUP BY filter_id, segment_label
"""

CHURN_HISTOGRAM = f"""
WITH binned AS (
    SELECT *, least(floor(30 * churn_probability), 29)::INT AS bin FROM {_VIEWS}
    WHERE segment_label IS NOT NULL
      AND NOT isnan(churn_probability) AND churn_probability BETWEEN 0 AND 1
)
SELECT filter_id, segment_label, bin, bin / 30 AS bin_start, (bin + 1) / 30 AS bin_end,
       count(*) AS customers
FROM binned GROUP BY ALL
"""

TOP_AT_RISK = f"""
SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY monetary DESC, customer_id)::INT
           AS risk_rank,
       customer_id, segment_label, monetary::DOUBLE AS monetary, recency, churn_probability
FROM {_VIEWS} WHERE at_risk QUALIFY risk_rank <= 10
"""

CAMPAIGN_AUDIENCES = f"""
SELECT filter_id, audience AS segment_label,
       count(*) FILTER (campaigns.segment_label = audience) AS customers, actions
FROM (
    SELECT *, unnest({list(PLAYBOOK)}) AS audience,
           unnest({["; ".join(actions) for actions in PLAYBOOK.values()]}) AS actions
    FROM {_VIEWS}
) AS campaigns GROUP BY filter_id, audience, actions
"""

RISK_THRESHOLD_SWEEP = f"""
WITH judged AS (
    SELECT filter_id, step, customer_id, monetary, {_above_threshold_sql("step / 20")} AS at_risk
    FROM (SELECT *, unnest(range(21))::INT AS step FROM {_VIEWS})
)
SELECT filter_id, step, step / 20 AS threshold, {_RISK}, {_RISK_PCT}
FROM judged GROUP BY filter_id, step
"""

DASHBOARD_CUBE = f"""
SELECT CASE grouping(segment_label, country)
           WHEN 0 THEN 'segment_country' WHEN 1 THEN 'segment' WHEN 2 THEN 'country' ELSE 'total'
       END AS level,
       segment_label, country, {_VOLUME}, {_RISK}, {_RISK_PCT}
FROM (SELECT *, {_above_threshold_sql("0.5")} AS at_risk FROM customer_profiles)
GROUP BY CUBE (segment_label, country)
"""

DASHBOARD_VIEW = """
SELECT segment_label, count(customer_id) AS customers,
       coalesce(sum(monetary), 0)::DOUBLE AS revenue,
       count(*) FILTER (at_risk) AS at_risk_customers,
       coalesce(sum(monetary) FILTER (at_risk), 0)::DOUBLE AS revenue_at_risk,
       (SELECT count(*) FROM customer_profiles) AS total_customers,
       (SELECT coalesce(sum(monetary), 0)::DOUBLE FROM customer_profiles) AS total_revenue,
       (SELECT avg(avg_order_value) FROM customer_profiles) AS avg_order_value,
       (SELECT avg(if(churn_probability > 0.5 AND NOT isnan(churn_probability), 100, 0))
        FROM customer_profiles) AS churn_risk_pct
FROM (SELECT unnest(['Champions', 'Loyal', 'At Risk', 'Dormant']) AS segment_label) LEFT JOIN (
    SELECT *, churn_probability > 0.5 AND NOT isnan(churn_probability) AS at_risk
    FROM customer_profiles
) USING (segment_label)
GROUP BY segment_label
"""
