"""DuckDB reference queries used to test the segment reports based on predefined centres."""

from tillwise.columns import FEATURES, MEASURES, MENU_ITEMS, STORE_FLAGS, STORES
from tillwise.plans.features_sql import TICKET_FEATURES
from tillwise.plans.ingest_sql import STORE_SITES

_SQUARED_DIFF_EXPRS = ", ".join(f"pow(f.{name} - c.{name}, 2)" for name in FEATURES)
_BASKET_COLUMNS = ", ".join(MENU_ITEMS)


def tagged(
    features_sql: str,
    centres_table: str = "(SELECT 0 AS trial_id, * FROM segment_centres)",
) -> str:
    """Build a query that assigns each feature row to its nearest centre in each trial.

    ``gaps`` holds the per-feature squared differences from that centre.
    """
    return f"""
        SELECT *, lead(squared_distance) OVER nearest_first - squared_distance AS margin
        FROM (
            SELECT f.*, trial_id, segment, [{_SQUARED_DIFF_EXPRS}] AS gaps, list_sum(gaps) AS squared_distance
            FROM ({features_sql}) f, {centres_table} c
        )
        WINDOW nearest_first AS (
            PARTITION BY trial_id, ticket_id, location, order_timestamp ORDER BY squared_distance, segment
        )
        QUALIFY row_number() OVER nearest_first = 1
    """


TAGGED = tagged(TICKET_FEATURES)

NEAREST_CENTRES = f"SELECT ticket_id, location, order_timestamp, segment, squared_distance, margin FROM ({TAGGED})"

SEGMENT_PROFILE = f"""
    SELECT segment, count(*) AS n_rows,
           {", ".join(f"avg({name}) AS {name}" for name in MEASURES)},
           {", ".join(f"sum({name})::BIGINT AS {name}" for name in STORE_FLAGS)}
    FROM ({TAGGED}) GROUP BY segment
"""

STORE_MODES = f"""
    SELECT * FROM ({STORE_SITES}) LEFT JOIN (
        SELECT location AS store, segment,
               (sum(count(*)) OVER (PARTITION BY location))::BIGINT AS store_rows, count(*) AS segment_rows
        FROM ({TAGGED}) WHERE location IN {STORES} GROUP BY location, segment
        QUALIFY rank() OVER (PARTITION BY location ORDER BY count(*) DESC) = 1
    ) ON location = store
"""

WEEKLY_DOMINANCE = f"""
    WITH counts AS (
        SELECT location, date_trunc('week', order_timestamp)::DATE AS week_start, segment, count(*) AS n
        FROM ({TAGGED}) GROUP BY ALL
    ),
    weeks AS (
        SELECT location, week_start, sum(n)::BIGINT AS n_rows,
               list(segment ORDER BY segment) FILTER (n = most) AS dominant, max(n) / sum(n) AS share
        FROM (SELECT *, max(n) OVER (PARTITION BY location, week_start) AS most FROM counts) GROUP BY ALL
    ),
    runs AS (
        SELECT *, dominant != lag(dominant) OVER in_time AS changed,
               row_number() OVER in_time
                   - row_number() OVER (PARTITION BY location, dominant ORDER BY week_start) AS run
        FROM weeks WINDOW in_time AS (PARTITION BY location ORDER BY week_start)
    )
    SELECT * EXCLUDE (run),
           (row_number() OVER (PARTITION BY location, dominant, run ORDER BY week_start))::INT AS streak
    FROM runs
"""

SEGMENT_OUTLIERS = f"""
    SELECT segment,
           (row_number() OVER (
               PARTITION BY segment ORDER BY squared_distance DESC, ticket_id, location, order_timestamp
           ))::INT AS place,
           ticket_id, location, order_timestamp, squared_distance,
           {list(FEATURES)}[list_position(gaps, list_max(gaps))] AS main_feature
    FROM ({TAGGED}) QUALIFY place <= 100
"""

TOP_BASKETS = f"""
    SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY n_rows DESC, {_BASKET_COLUMNS}))::INT AS place,
           {_BASKET_COLUMNS}, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY segment) AS share,
           share / (sum(n_rows) OVER (PARTITION BY {_BASKET_COLUMNS}) / sum(n_rows) OVER ()) AS lift
    FROM (SELECT segment, {_BASKET_COLUMNS}, count(*) AS n_rows FROM ({TAGGED}) GROUP BY ALL)
    QUALIFY place <= 10
"""
