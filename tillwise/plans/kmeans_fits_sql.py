"""DuckDB reference query used to test the job that scores candidate centres."""

from tillwise.plans.features_sql import TICKET_FEATURES
from tillwise.plans.segment_reports_sql import tagged

TRIAL_INERTIA = f"""
    SELECT trial_id, n_centres, count(DISTINCT segment)::INT AS used_centres, count(*) AS n_rows,
           sum(squared_distance) AS inertia
    FROM ({tagged(TICKET_FEATURES, "trial_centres")})
    JOIN (SELECT trial_id, count(*)::INT AS n_centres FROM trial_centres GROUP BY trial_id) USING (trial_id)
    GROUP BY trial_id, n_centres
"""
