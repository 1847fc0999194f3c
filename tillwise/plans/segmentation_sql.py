"""DuckDB SQL reference queries for the jobs in ``segmentation`` that do not fit a model."""

from tillwise.plans.scores_sql import RFM, STANDARDIZED_MEASURES, build_rfm_scores_sql
from tillwise.plans.transactions_sql import LINES, REFERENCE_TIME

SEGMENT_NAMES = "['Champions', 'Loyal', 'At Risk', 'Dormant']"


def _build_segment_assignment_sql(customers: str) -> str:
    return f"""(
    WITH nearest AS (
        SELECT model, customer_id, cluster_no, p.monetary,
               sqrt(((p.recency - c.recency) / recency_scale) ^ 2
                    + ((p.frequency - c.frequency) / frequency_scale) ^ 2
                    + ((p.monetary - c.monetary) / monetary_scale) ^ 2) AS distance
        FROM {customers} AS p, segment_centres AS c
        QUALIFY row_number() OVER (
            PARTITION BY model, customer_id ORDER BY distance, cluster_no) = 1
    ), places AS (
        SELECT model, cluster_no,
               row_number() OVER (PARTITION BY model ORDER BY avg(monetary) DESC, cluster_no)
                   AS place
        FROM nearest GROUP BY model, cluster_no
    )
    SELECT *, {SEGMENT_NAMES}[least(place, 4)] AS segment_label
    FROM nearest JOIN places USING (model, cluster_no))"""


ASSIGN_STORED_SEGMENTS = f"""
SELECT model, customer_id, cluster_no, distance, segment_label FROM {_build_segment_assignment_sql(RFM)}
"""

_CUTOFF = f"({REFERENCE_TIME} - INTERVAL 90 DAY)"
_EARLIER_RFM = build_rfm_scores_sql(
    f"(SELECT * FROM {LINES} WHERE invoice_ts < {_CUTOFF})", _CUTOFF
)

SEGMENT_MIGRATION = f"""
WITH a AS {_build_segment_assignment_sql(_EARLIER_RFM)}, b AS {_build_segment_assignment_sql(RFM)}, moves AS (
    SELECT model, coalesce(a.segment_label, 'New') AS from_label, b.segment_label AS to_label,
           count(*) AS customers, sum(b.monetary)::DOUBLE AS monetary
    FROM b LEFT JOIN a USING (model, customer_id)
    GROUP BY ALL
)
SELECT *, 100 * customers / sum(customers) OVER (PARTITION BY model, from_label) AS from_pct
FROM moves
"""

CLUSTER_INERTIA = f"""
WITH points AS (
    SELECT segment_label, {STANDARDIZED_MEASURES}
    FROM customer_profiles WHERE list_contains({SEGMENT_NAMES}, segment_label)
), centres AS (
    SELECT segment_label, count(*) AS customers, avg(z_recency) AS z_recency,
           avg(z_frequency) AS z_frequency, avg(z_monetary) AS z_monetary
    FROM points GROUP BY ALL
), spread AS (
    SELECT c.*, sum((p.z_recency - c.z_recency) ^ 2 + (p.z_frequency - c.z_frequency) ^ 2
                    + (p.z_monetary - c.z_monetary) ^ 2) AS inertia
    FROM points AS p JOIN centres AS c USING (segment_label) GROUP BY ALL
)
SELECT *, sum(inertia) OVER () AS total_inertia FROM spread
"""
