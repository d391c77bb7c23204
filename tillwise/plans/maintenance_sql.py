"""DuckDB reference queries that test the incremental jobs by fully recomputing their expected output."""

from tillwise.plans.features_sql import COMPLETE_PREDICATE, features_query
from tillwise.plans.segment_reports_sql import TAGGED, tagged

LATEST_UPDATES = f"""
    SELECT ticket_id, item_name, item_count, location, order_timestamp, lat, long, update_id, received_at
    FROM line_updates WHERE {COMPLETE_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY ticket_id, item_name ORDER BY received_at DESC, update_id DESC) = 1
"""

CORRECTED_FEATURES = f"""
    WITH winners AS ({LATEST_UPDATES}),
    corrected AS (
        SELECT * FROM ticket_lines ANTI JOIN winners USING (ticket_id, item_name)
        UNION ALL BY NAME SELECT * EXCLUDE (update_id, received_at) FROM winners
    )
    SELECT *, ticket_id IN (SELECT ticket_id FROM winners) AS updated FROM ({features_query("corrected")})
"""

SEGMENT_COUNTS_BEFORE_AND_AFTER = f"""
    SELECT *,
           rows_before > 0 AND rows_before = max(rows_before) OVER (PARTITION BY location) AS dominant_before,
           rows_after > 0 AND rows_after = max(rows_after) OVER (PARTITION BY location) AS dominant_after
    FROM (
        SELECT location, segment, count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after
        FROM (
            SELECT location, segment, false AS later FROM ({TAGGED})
            UNION ALL SELECT location, segment, true FROM ({tagged(CORRECTED_FEATURES)})
        )
        GROUP BY location, segment
    )
"""

DAILY_SEGMENT_TOTALS = f"""
    SELECT order_timestamp::DATE AS order_date, segment, count(*) AS n_rows, count(DISTINCT ticket_id) AS n_tickets,
           sum(squared_distance) AS sse
    FROM ({TAGGED}) GROUP BY ALL
"""
