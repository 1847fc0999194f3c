"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``metrics``."""

_USABLE = """(
    SELECT DISTINCT * FROM model_scores
    WHERE label IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1)"""

_THRESHOLDS = f"""(
    SELECT DISTINCT model, probability AS threshold,
           sum(label) OVER at_or_above::BIGINT AS true_positives,
           sum(1 - label) OVER at_or_above::BIGINT AS false_positives,
           sum(label) OVER (PARTITION BY model)::BIGINT AS churned,
           sum(1 - label) OVER (PARTITION BY model)::BIGINT AS active
    FROM {_USABLE} WINDOW at_or_above AS (PARTITION BY model ORDER BY probability DESC))"""

_STEPS = f"""(
    SELECT *, true_positives - lag(true_positives, 1, 0) OVER descending AS rise,
           false_positives - lag(false_positives, 1, 0) OVER descending AS run
    FROM {_THRESHOLDS} WINDOW descending AS (PARTITION BY model ORDER BY threshold DESC))"""

MODEL_RANKING_METRICS = f"""
SELECT model, churned + active AS customers, churned,
       sum(rise * (active - false_positives + run / 2)) / nullif(churned * active, 0) AS roc_auc,
       coalesce(sum(rise * true_positives / (true_positives + false_positives))
                / nullif(churned, 0), 0) AS average_precision
FROM {_STEPS} GROUP BY model, churned, active
"""

ROC_CURVE = f"""
WITH corners AS (
    SELECT model, false_positives, true_positives, threshold,
           false_positives / active AS fpr, true_positives / churned AS tpr
    FROM {_STEPS} WHERE churned > 0 AND active > 0
    WINDOW descending AS (PARTITION BY model ORDER BY threshold DESC)
    QUALIFY row_number() OVER descending = 1
         OR lead(rise) OVER descending IS DISTINCT FROM rise
         OR lead(run) OVER descending IS DISTINCT FROM run
)
SELECT * FROM corners UNION ALL SELECT DISTINCT model, 0, 0, NULL, 0, 0 FROM corners
"""

PRECISION_RECALL_CURVE = f"""
SELECT model, true_positives + false_positives AS flagged, threshold, true_positives,
       true_positives / flagged AS precision, true_positives / churned AS recall
FROM {_THRESHOLDS} WHERE churned > 0
"""

CONFUSION_MATRIX = f"""
SELECT model, actual, predicted,
       count(*) FILTER ((label = 1) = (actual = 'Churned')
                        AND (probability > 0.5) = (predicted = 'Churned')) AS customers
FROM (
    SELECT *, unnest(['Active', 'Active', 'Churned', 'Churned']) AS actual,
           unnest(['Active', 'Churned', 'Active', 'Churned']) AS predicted
    FROM {_USABLE}
) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT model, name,
           sum(customers) FILTER (actual = name AND predicted = name) AS hits,
           sum(customers) FILTER (predicted = name) AS predictions,
           sum(customers) FILTER (actual = name) AS support
    FROM (SELECT *, unnest(['Active', 'Churned']) AS name FROM ({CONFUSION_MATRIX})) GROUP BY ALL
), classes AS (
    SELECT *, coalesce(hits / nullif(predictions, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM counts
)
SELECT model, name AS report_row, p AS precision, r AS recall, f1, support::BIGINT AS support
FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
"""

THRESHOLD_TRADEOFF = f"""
WITH judged AS (
    SELECT *, probability > step / 20 AS above
    FROM (SELECT *, unnest(range(21))::INT AS step FROM {_USABLE})
    LEFT JOIN customer_profiles USING (customer_id)
)
SELECT model, step, step / 20 AS threshold,
       count(*) FILTER (above) AS flagged,
       count(*) FILTER (above AND label = 1) AS caught,
       coalesce(caught / nullif(flagged, 0), 0) AS precision,
       coalesce(caught / nullif(sum(label), 0), 0) AS recall,
       coalesce(sum(monetary) FILTER (above AND label = 1), 0)::DOUBLE AS caught_revenue,
       coalesce(sum(monetary) FILTER (NOT above AND label = 1), 0)::DOUBLE AS missed_revenue
FROM judged GROUP BY model, step
"""
