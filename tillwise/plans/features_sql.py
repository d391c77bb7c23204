"""DuckDB reference queries used to test the feature jobs."""

from tillwise.columns import FEATURES, MENU_ITEMS, STORES

COMPLETE_PREDICATE = "ticket_id IS NOT NULL AND item_name IS NOT NULL AND location IS NOT NULL AND order_timestamp IS NOT NULL"

_ITEM_COUNT_EXPRS = ", ".join(
    f"coalesce(max(item_count) FILTER (item_name = '{item}'), 0) AS {item}"
    for item in MENU_ITEMS
)
_STORE_FLAG_EXPRS = ", ".join(
    f"(location = '{store}')::INT AS store_{store}" for store in STORES
)


def prepared_lines_query(lines_table: str) -> str:
    """Build a query that drops incomplete lines and fills null item counts with 0."""
    return f"""
        SELECT ticket_id, item_name, coalesce(item_count, 0) AS item_count, location, order_timestamp
        FROM {lines_table} WHERE {COMPLETE_PREDICATE}
    """


def consistent_lines_query(lines_table: str) -> str:
    """Build a query for complete lines, excluding tickets with conflicting counts for an item."""
    return f"""
        WITH counted AS ({prepared_lines_query(lines_table)})
        SELECT * FROM counted WHERE ticket_id NOT IN (
            SELECT ticket_id FROM counted GROUP BY ticket_id, item_name HAVING count(DISTINCT item_count) > 1
        )
    """


def features_query(lines_table: str) -> str:
    """Build a query that computes ticket features from a table of order lines."""
    return f"""
        WITH kept AS ({consistent_lines_query(lines_table)})
        SELECT *, hour(order_timestamp)::INT AS hour, {_STORE_FLAG_EXPRS}
        FROM (SELECT DISTINCT ticket_id, location, order_timestamp FROM kept)
        JOIN (SELECT ticket_id, {_ITEM_COUNT_EXPRS} FROM kept GROUP BY ticket_id) USING (ticket_id)
    """


TICKET_FEATURES = features_query("ticket_lines")

WIDE_ITEM_COUNTS = f"SELECT ticket_id, {_ITEM_COUNT_EXPRS} FROM ({consistent_lines_query('ticket_lines')}) GROUP BY ticket_id"

ITEM_VECTORS = f"""
    WITH items AS (SELECT DISTINCT ticket_id, item_name, item_count FROM ({consistent_lines_query("ticket_lines")})),
    vocabulary AS (
        SELECT item_name, (row_number() OVER (ORDER BY item_name) - 1)::INT AS place, (count(*) OVER ())::INT AS width
        FROM items GROUP BY item_name
    )
    SELECT ticket_id, width,
           coalesce(list(place ORDER BY place) FILTER (item_count != 0), []) AS positions,
           coalesce(list(item_count ORDER BY place) FILTER (item_count != 0), []) AS counts
    FROM items JOIN vocabulary USING (item_name) GROUP BY ticket_id, width
"""

STORE_VOCABULARY = f"""
    SELECT location, (row_number() OVER (ORDER BY location) - 1)::INT AS position,
           'store_' || location AS column_name, count(*) AS n_rows
    FROM ({TICKET_FEATURES}) GROUP BY location
"""

_STORE_CODES = f"""
    SELECT location AS store, [(place = position)::INT FOR place IN range(width)] AS flags
    FROM (SELECT *, count(*) OVER () AS width FROM ({STORE_VOCABULARY}))
"""

ENCODED_TICKETS = f"""
    SELECT ticket_id, location, order_timestamp, flags, store
    FROM ({TICKET_FEATURES}) JOIN ({_STORE_CODES}) ON location = store
"""

ENCODED_UPDATES = f"""
    SELECT update_id, location,
           CASE WHEN location IS NULL THEN 'missing' WHEN store IS NULL THEN 'unseen' ELSE 'ok' END AS status,
           flags, store
    FROM (SELECT DISTINCT update_id, location FROM line_updates) LEFT JOIN ({_STORE_CODES}) ON location = store
"""

FEATURE_COVARIANCE = f"""
    WITH cells AS (
        SELECT ticket_id, location, order_timestamp,
               unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}])::DOUBLE AS value
        FROM ({TICKET_FEATURES})
    ),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, avg(a.value) AS mean_a,
               covar_pop(a.value, b.value) AS covariance, stddev_pop(a.value) * stddev_pop(b.value) AS scale
        FROM cells a JOIN cells b USING (ticket_id, location, order_timestamp) GROUP BY ALL
    )
    SELECT feature_a, feature_b, mean_a, covariance, covariance / nullif(scale, 0) AS correlation,
           if(feature_a = feature_b, covariance, NULL)
               / nullif(sum(covariance) FILTER (feature_a = feature_b) OVER (), 0) AS variance_share
    FROM pairs
"""
