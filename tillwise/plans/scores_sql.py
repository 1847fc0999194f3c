"""DuckDB SQL reference queries for the jobs in ``scores``."""

from tillwise.plans.transactions_sql import ALL_LINES, LINES, REFERENCE_TIME


def elapsed_days_sql(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor(date_diff('microsecond', {start}, {end}) / 86400e6)::BIGINT"


def build_rfm_scores_sql(lines: str, as_of: str, group_col: str | None = None) -> str:
    """Build SQL for the RFM measures, ranks and scores of ``lines``, optionally per ``group_col``."""
    key_prefix = f"{group_col}, " if group_col else ""
    partition_clause = f"PARTITION BY {group_col}" if group_col else ""

    def score_sql(rank_col: str) -> str:
        return f"if(customers = 1, 1, greatest(1, ceil(5 * ({rank_col} - 1) / (customers - 1))))::INT"

    return f"""(
    SELECT *,
           {score_sql("recency_rank")} AS recency_score,
           {score_sql("frequency_rank")} AS frequency_score,
           {score_sql("monetary_rank")} AS monetary_score,
           recency_score + frequency_score + monetary_score AS rfm_score,
           (recency > 90)::INT AS is_churned
    FROM (
        SELECT *,
               row_number() OVER ({partition_clause} ORDER BY recency, customer_id) AS recency_rank,
               row_number() OVER ({partition_clause} ORDER BY frequency DESC, customer_id) AS frequency_rank,
               row_number() OVER ({partition_clause} ORDER BY monetary DESC, customer_id) AS monetary_rank,
               count(*) OVER ({partition_clause}) AS customers
        FROM (
            SELECT {key_prefix}customer_id,
                   {elapsed_days_sql("max(invoice_ts)", as_of)} AS recency,
                   count(DISTINCT invoice_no) AS frequency,
                   sum(revenue) AS monetary,
                   max(invoice_ts) AS last_purchase
            FROM {lines} GROUP BY {key_prefix}customer_id HAVING last_purchase IS NOT NULL
        )
    ))"""


RFM = build_rfm_scores_sql(LINES, REFERENCE_TIME)
_MEASURES = "customer_id, recency, frequency, monetary::DOUBLE AS monetary"
_SCORES = "recency_score, frequency_score, monetary_score"

RFM_TABLE = f"SELECT {_MEASURES}, {_SCORES}, rfm_score FROM {RFM}"

RFM_RANKS = f"SELECT {_MEASURES}, recency_rank, frequency_rank, monetary_rank, customers FROM {RFM}"

RFM_AT_REFERENCE_TIME = f"""
SELECT {_MEASURES}, {_SCORES}, rfm_score, is_churned FROM {build_rfm_scores_sql(LINES, "TIMESTAMP '2025-07-01'")}
"""

RFM_BY_COUNTRY = f"""
SELECT country, {_MEASURES}, {_SCORES}, rfm_score
FROM {build_rfm_scores_sql(LINES, REFERENCE_TIME, "country")} WHERE country IS NOT NULL
"""

RFM_DESCRIBE = f"""
WITH stacked AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS measure,
           (unnest([recency, frequency, monetary]) * 100)::DOUBLE AS hundredths
    FROM {RFM}
)
SELECT measure,
       count(hundredths) AS customers,
       round_even(avg(hundredths), 0) / 100 AS mean_value,
       round_even(stddev_samp(hundredths), 0) / 100 AS std_value,
       round_even(min(hundredths), 0) / 100 AS min_value,
       round_even(round(quantile_cont(hundredths, 0.25), 6), 0) / 100 AS q1,
       round_even(round(quantile_cont(hundredths, 0.5), 6), 0) / 100 AS median,
       round_even(round(quantile_cont(hundredths, 0.75), 6), 0) / 100 AS q3,
       round_even(max(hundredths), 0) / 100 AS max_value
FROM (SELECT unnest(['recency', 'frequency', 'monetary']) AS measure)
LEFT JOIN stacked USING (measure) GROUP BY ALL
"""


def z_score_sql(column: str, fit_filter: str = "true") -> str:
    """Build SQL for a z-score, using the mean and population stddev of rows matching ``fit_filter``."""

    def window_agg_sql(func_name: str) -> str:
        return f"{func_name}({column}) FILTER ({fit_filter}) OVER ()"

    is_constant = f"{window_agg_sql('min')} = {window_agg_sql('max')}"
    return f"({column} - {window_agg_sql('avg')}) / if({is_constant}, 1, {window_agg_sql('stddev_pop')})"


STANDARDIZED_MEASURES = ", ".join(
    f"{z_score_sql(name)} AS z_{name}" for name in ("recency", "frequency", "monetary")
)

STANDARDIZED_RFM = f"SELECT customer_id, {STANDARDIZED_MEASURES} FROM {RFM}"

CHURN_RATE_BY_THRESHOLD = f"""
SELECT threshold_days,
       count(customer_id) AS customers,
       count(*) FILTER (recency > threshold_days) AS churned,
       100 * churned / nullif(count(customer_id), 0) AS churn_pct,
       coalesce(sum(monetary) FILTER (recency > threshold_days), 0)::DOUBLE AS churned_revenue
FROM (SELECT unnest([30, 60, 90, 120, 180, 365]) AS threshold_days) LEFT JOIN {RFM} ON true
GROUP BY threshold_days
"""

RFM_SCORE_GRID = f"""
WITH grid AS (
    SELECT (i // 25 + 1)::INT AS recency_score, (i // 5 % 5 + 1)::INT AS frequency_score,
           (i % 5 + 1)::INT AS monetary_score
    FROM range(125) AS cells(i)
), cells AS (
    SELECT {_SCORES}, count(customer_id) AS customers,
           coalesce(sum(monetary), 0)::DOUBLE AS revenue, count(*) FILTER (recency > 90) AS churned
    FROM grid LEFT JOIN {RFM} USING ({_SCORES}) GROUP BY ALL
)
SELECT *, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_pct,
       100 * churned / nullif(customers, 0) AS churn_pct
FROM cells
"""

_LINES_BY_SNAPSHOT = f"""(
    SELECT * FROM {LINES} JOIN (
        SELECT date_trunc('month', {REFERENCE_TIME})::TIMESTAMP - to_months(age::INT) AS snapshot
        FROM range(12) AS ages(age)
    ) ON invoice_ts < snapshot)"""

RFM_MONTHLY_SNAPSHOTS = f"""
SELECT snapshot::DATE AS snapshot_date, {_MEASURES}, {_SCORES}, rfm_score, is_churned
FROM {build_rfm_scores_sql(_LINES_BY_SNAPSHOT, "snapshot", "snapshot")}
"""

MONTHLY_CHURN_FLOW = f"""
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(invoice_ts))::TIMESTAMP, max(invoice_ts), INTERVAL 1 MONTH
    )) AS opening
    FROM {LINES}
), states AS (
    SELECT opening,
           max(invoice_ts) FILTER (invoice_ts < opening) + INTERVAL 91 DAY <= opening AS was_out,
           max(invoice_ts) + INTERVAL 91 DAY <= opening + INTERVAL 1 MONTH AS is_out
    FROM months JOIN {LINES} ON invoice_ts < opening + INTERVAL 1 MONTH
    GROUP BY opening, customer_id
)
SELECT opening::DATE AS month_start,
       count(*) FILTER (was_out IS NULL) AS new_customers,
       count(*) FILTER (NOT was_out AND NOT is_out) AS retained,
       count(*) FILTER (NOT was_out AND is_out) AS newly_churned,
       count(*) FILTER (was_out AND NOT is_out) AS reactivated,
       count(*) FILTER (was_out AND is_out) AS still_churned,
       100 * newly_churned / nullif(retained + newly_churned, 0) AS churn_pct
FROM states GROUP BY opening
"""

_JOINT_RFM = build_rfm_scores_sql(
    ALL_LINES, f"(SELECT max(invoice_ts) + INTERVAL 24 HOUR FROM {ALL_LINES})"
)

RFM_SCORE_CHANGES = f"""
WITH a AS {RFM}, b AS {_JOINT_RFM}
SELECT customer_id, if(a.rfm_score IS NULL, 'new', 'changed') AS change,
       a.recency_score AS old_recency_score, a.frequency_score AS old_frequency_score,
       a.monetary_score AS old_monetary_score, a.is_churned AS old_is_churned,
       b.recency_score AS new_recency_score, b.frequency_score AS new_frequency_score,
       b.monetary_score AS new_monetary_score, b.is_churned AS new_is_churned
FROM b LEFT JOIN a USING (customer_id)
WHERE a.rfm_score IS NULL OR a.recency_score <> b.recency_score
   OR a.frequency_score <> b.frequency_score OR a.monetary_score <> b.monetary_score
   OR a.is_churned <> b.is_churned
"""
