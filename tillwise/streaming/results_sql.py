"""DuckDB reference queries that compute the streaming jobs' expected results over full tables, for use in tests."""

from tillwise.columns import FEATURES, MENU_ITEMS
from tillwise.plans.features_sql import prepared_lines_query
from tillwise.plans.ingest_sql import PARSED_TILL_LINES
from tillwise.plans.segment_reports_sql import TAGGED
from tillwise.plans.waiting_times_sql import READINGS_WITH_STARTS, scoring_query
from tillwise.sources.till_csv import STATUSES

TILL_FILE_TOTALS = f"""
    SELECT file_name, {", ".join(f"count(*) FILTER (status = '{status}') AS n_{status}" for status in STATUSES)},
           min(order_timestamp) FILTER (status = 'ok') AS first_order,
           max(order_timestamp) FILTER (status = 'ok') AS last_order
    FROM ({PARSED_TILL_LINES}) JOIN till_exports USING (line_id) GROUP BY file_name
"""

HOURLY_ITEM_COUNTS = f"""
    SELECT location, date_trunc('hour', order_timestamp) AS hour_start, count(*) AS n_lines,
           count(DISTINCT (ticket_id, order_timestamp)) AS n_orders,
           {", ".join(f"sum(if(item_name = '{item}', item_count, 0))::BIGINT AS {item}" for item in MENU_ITEMS)}
    FROM (SELECT DISTINCT * FROM ({prepared_lines_query("ticket_lines")})) GROUP BY ALL
"""

TAGGED_TICKETS = f"SELECT ticket_id, location, order_timestamp, {', '.join(FEATURES)}, segment FROM ({TAGGED})"

DAILY_DOMINANT_SEGMENTS = f"""
    SELECT *, (sum(segment_rows) OVER one_day)::BIGINT AS day_rows
    FROM (SELECT location, order_timestamp::DATE AS order_date, segment, count(*) AS segment_rows
          FROM ({TAGGED}) GROUP BY ALL)
    WINDOW one_day AS (PARTITION BY location, order_date) QUALIFY segment_rows = max(segment_rows) OVER one_day
"""

DAILY_READING_METRICS = f"""
    SELECT measured_at::DATE AS reading_date, count(x) AS n, count(*) - count(x) AS skipped,
           avg(log_density) AS mean_log_density, avg(gamma) AS mean_gamma, count(*) FILTER (log_density < -20) AS alarms
    FROM ({scoring_query(READINGS_WITH_STARTS)}) WHERE measured_at IS NOT NULL GROUP BY ALL
"""
