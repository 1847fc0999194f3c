"""DuckDB SQL reference query for the single inference-only job in ``models``."""

from tillwise.plans.examples_sql import FEATURE_VALUES
from tillwise.plans.scores_sql import RFM

SCORE_WITH_STORED_MODELS = f"""
WITH terms AS (
    SELECT churn_weights.*, customer_id FROM churn_weights, {RFM}
), sums AS (
    SELECT model, customer_id,
           coalesce(sum(if(feature = 'intercept', weight,
                           weight * (value - feature_mean) / feature_scale)), 0) AS log_odds
    FROM terms LEFT JOIN {FEATURE_VALUES} USING (customer_id, feature) GROUP BY ALL
)
SELECT model, customer_id, 1 / (1 + exp(-log_odds)) AS probability,
       (log_odds > 0)::INT AS prediction
FROM sums
"""
