"""DuckDB reference queries used to test the ingestion jobs."""

from tillwise.plans.features_sql import COMPLETE_PREDICATE, prepared_lines_query

_COORDINATE_EXPRS = (
    "if(isnan(lat), NULL, lat) AS lat, if(isnan(long), NULL, long) AS long"
)

LOADED_LINES = f"""
    SELECT *, count(*) AS copies FROM (
        SELECT ticket_id, item_name, item_count, location, order_timestamp, {_COORDINATE_EXPRS},
               CASE WHEN ticket_id IS NULL THEN 'null_ticket_id'
                    WHEN item_name IS NULL THEN 'null_item_name'
                    WHEN location IS NULL THEN 'null_location'
                    WHEN order_timestamp IS NULL THEN 'null_order_timestamp'
                    ELSE 'ok' END AS status
        FROM ticket_lines
    ) GROUP BY ALL
"""

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7)

PARSED_TILL_LINES = rf"""
    WITH split AS (
        SELECT *, regexp_full_match(raw_line, '{_RECORD_PATTERN}') AS has_seven,
               [nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN
                [{", ".join(f"regexp_extract(raw_line, '^{_RECORD_PATTERN}$', {group})" for group in range(1, 8))}]] AS cells
        FROM till_exports
    ),
    checked AS (
        SELECT *, has_seven
            AND list_bool_and([cell IS NULL OR (regexp_full_match(cell, '-?[0-9]+')
                               AND try_cast(cell AS BIGINT) IS NOT NULL) FOR cell IN [cells[1], cells[3]]])
            AND list_bool_and([cell IS NULL OR regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') FOR cell IN cells[6:7]])
            AND strftime(try_strptime(cells[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM cells[5]
            AS fits
        FROM split
    ),
    typed AS (
        SELECT line_id, raw_line, has_seven, cells, fits, if(fits, cells, NULL) AS kept,
               kept[1]::BIGINT AS ticket_id, kept[2] AS item_name, kept[3]::BIGINT AS item_count, kept[4] AS location,
               kept[5]::TIMESTAMP AS order_timestamp, kept[6]::DOUBLE AS lat, kept[7]::DOUBLE AS long
        FROM checked
    )
    SELECT line_id,
           CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                WHEN has_seven
                    AND cells = ['ticket_id', 'item_name', 'item_count', 'location', 'order_timestamp', 'lat', 'long']
                    THEN 'header'
                WHEN NOT fits THEN 'malformed'
                WHEN {COMPLETE_PREDICATE} THEN 'ok'
                ELSE 'incomplete' END AS status,
           ticket_id, item_name, item_count, location, order_timestamp, lat, long
    FROM typed
"""

TICKET_CONFLICTS = f"""
    WITH marked AS (
        SELECT *, count(*) OVER item > 1 AS repeated, min(item_count) OVER item < max(item_count) OVER item AS clash
        FROM ({prepared_lines_query("ticket_lines")}) WINDOW item AS (PARTITION BY ticket_id, item_name)
    )
    SELECT ticket_id, count(*) AS n_lines, count(DISTINCT item_name) AS n_items,
           count(DISTINCT item_name) FILTER (repeated) AS repeated_items,
           count(DISTINCT item_name) FILTER (clash) AS conflicting_items,
           count(DISTINCT (location, order_timestamp)) AS n_headers, count(DISTINCT location) AS n_locations,
           min(order_timestamp) AS first_order, max(order_timestamp) AS last_order
    FROM marked GROUP BY ticket_id HAVING repeated_items > 0 OR n_headers > 1
"""

TICKET_HEADERS = f"""
    SELECT DISTINCT ticket_id, location, order_timestamp, hour(order_timestamp)::INT AS hour
    FROM ticket_lines WHERE {COMPLETE_PREDICATE}
"""

STORE_SITES = f"SELECT DISTINCT location, {_COORDINATE_EXPRS} FROM ticket_lines WHERE location IS NOT NULL"
