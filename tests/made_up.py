"""Synthetic input tables for tests, including deliberately malformed text and invalid values."""

import datetime
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.columns import FEATURES, MENU_ITEMS, STORES

NAN, INF = float("nan"), float("inf")
_TIME = pa.timestamp("us")
_LONG = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_LINE_COLUMNS = {
    **{"ticket_id": _LONG, "item_name": _TEXT, "item_count": _LONG, "location": _TEXT},
    **{"order_timestamp": _TIME, "lat": _REAL, "long": _REAL},
}
_MIXTURE_PARAMETER_COLUMNS = dict.fromkeys(("u0", "u1", "std0", "std1", "alpha"), _REAL)
_CENTRE_COLUMNS = {"segment": _LONG, **dict.fromkeys(FEATURES, _REAL)}
TABLE_COLUMNS = {
    "ticket_lines": _LINE_COLUMNS,
    "line_updates": {"update_id": _LONG, **_LINE_COLUMNS, "received_at": _TIME},
    "till_exports": {"line_id": _LONG, "file_name": _TEXT, "raw_line": _TEXT},
    "readings": {
        "reading_id": _LONG,
        "series_id": _LONG,
        "x": _REAL,
        "measured_at": _TIME,
    },
    "series_starts": {"series_id": _LONG, **_MIXTURE_PARAMETER_COLUMNS},
    "trial_starts": {"trial_id": _LONG, **_MIXTURE_PARAMETER_COLUMNS},
    "segment_centres": _CENTRE_COLUMNS,
    "trial_centres": {"trial_id": _LONG, **_CENTRE_COLUMNS},
    "mixture_components": {
        **{"component": _LONG, "weight": _REAL},
        **{"mean": pa.list_(_REAL), "covariance": pa.list_(pa.list_(_REAL))},
    },
}

EDGE_CASE_LOCATIONS = [
    "",
    " 3",
    "3 ",
    "10",
    "north_1",
    "North_1",
    "Süd",
    "８",
    "🍔",
    'a,"b"',
    "two\nlines",
    "back\\",
    "${x}'",
]
EDGE_CASE_ITEMS = [
    "Burger",
    "fries ",
    "café",
    "café",
    "🍟",
    "～",
    "",
    "no onions, " * 500,
]

# 02:30 on this day doesn't exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime.datetime(2025, 3, 9, 2, 30)

_VALID_TILL_LINE = "1,burger,2,3,2025-03-09 02:30:00,31.5,-41"
TILL_LINE_STATUSES = {
    _VALID_TILL_LINE: "ok",
    '"1","burger","2","3","2025-03-09 02:30:00","31.5","-41"': "ok",
    '-9223372036854775808,"a ""b"", c",-007, 3,2024-02-29 23:59:59,,""': "ok",
    '2,"""",,"two\nlines",2025-01-01 00:00:00,0,0': "ok",
    f'3,"{'no ""onions"", ' * 4000}",1,1,2025-01-01 00:00:00,0,0': "ok",
    ",,,,,,": "incomplete",
    _VALID_TILL_LINE.replace("burger", '""'): "incomplete",
    "ticket_id,item_name,item_count,location,order_timestamp,lat,long": "header",
    '"ticket_id",item_name,item_count,location,order_timestamp,lat,"long"': "header",
    "": "blank",
    None: "blank",
    **dict.fromkeys(
        [
            " ",
            _VALID_TILL_LINE + ",",
            _VALID_TILL_LINE + "\n",
            _VALID_TILL_LINE[2:],
            _VALID_TILL_LINE.replace(",", ";"),
        ],
        "malformed",
    ),
    **{
        _VALID_TILL_LINE.replace("burger", name): "malformed"
        for name in ('"burger', 'bur"ger', '"bur"ger"', ' "burger"')
    },
    **{
        f"{number}{_VALID_TILL_LINE[1:]}": "malformed"
        for number in ("+1", "1.0", "one", " 1", "１", "-", "9223372036854775808")
    },
    **{
        _VALID_TILL_LINE.replace("31.5", number): "malformed"
        for number in ("3e1", "NaN", ".5", "31.", "31.5d")
    },
    **{
        _VALID_TILL_LINE.replace("2025-03-09", day): "malformed"
        for day in ("2025-02-29", "2025-3-9", "09/03/2025", "2025-13-01")
    },
    **{
        _VALID_TILL_LINE.replace(" 02:30:00", time): "malformed"
        for time in (" 24:00:00", " 02:30:60", "T02:30:00", " 02:30", "")
    },
}


def make_timestamp(hour, minute=0, day=1, month=1):
    return datetime.datetime(2025, month, day, hour, minute)


def make_line(
    ticket_id,
    item="burger",
    count=1,
    location="1",
    time=make_timestamp(12),
    lat=31.0,
    long=-41.0,
):
    return ticket_id, item, count, location, time, lat, long


def make_centre(hour, basket=(1, 1, 1, 1), flags=(0,) * 9):
    return (*basket, hour, *flags)


def make_model_tables():
    """Build hard-coded model tables with non-contiguous IDs and unsorted rows."""
    covariance = (np.diag([2, 2, 2, 2, 9, *[0.25] * 9]) + 0.0625).tolist()
    return {
        "segment_centres": [
            (7, *make_centre(20)),
            (-2, *make_centre(4, flags=(0.25, *[0] * 8))),
            (5_000_000_000, *make_centre(12)),
        ],
        "trial_centres": [
            (trial_id, segment, *make_centre(hour))
            for trial_id, hours in {
                4: (3, 12, 20),
                2: (5, 5, 18),
                9: (6, 18, 1930),
                6: (12,),
                8: (3, 12, 20),
            }.items()
            for segment, hour in enumerate(hours)
        ],
        "mixture_components": [
            (component, weight, make_centre(hour, flags=(0.125,) * 9), covariance)
            for component, weight, hour in ((8, 0.25, 4), (1, 0.5, 12), (3, 0.25, 20))
        ],
        "trial_starts": [
            *[
                (5, 11, 3, 1, 2, 0.5),
                (3, 11, 3, 1, 2, 0.5),
                (1, 6, 6, 2, 2, 0.5),
                (2, 600, 180, 5, 60, 0.3),
            ],
            *[
                (6, 9, 4, 0, 1, 0.3),
                (7, 9, 4, 1, 1, None),
                (8, NAN, 4, 1, 1, 0.3),
                (9, 9, 4, 1, INF, 0.3),
            ],
        ],
        "series_starts": [
            (1, 12, 2, 2, 2, 0.4),
            (2, 9, 4, 1, 1, 1),
            (3, 600, 2, 1, 1, 0.5),
            (5, 8, 6, 1, 1, 0.5),
        ],
    }


def make_edge_case_tables():
    rng = random.Random(7)
    lines = _make_edge_case_lines(rng)
    return {
        "ticket_lines": lines,
        "line_updates": _make_edge_case_updates(rng, lines),
        "till_exports": [
            (n, rng.choice(["a.csv", "A.csv", ""]), raw)
            for n, raw in enumerate([*TILL_LINE_STATUSES] * 2)
        ],
        "readings": _make_edge_case_readings(rng),
    }


def write_tables(data_dir, tables, files=1):
    """Write all input tables as Parquet. Omitted model tables use the defaults; other omitted tables are empty."""
    for name in TABLE_COLUMNS:
        rows = list({**make_model_tables(), **tables}.get(name, []))
        n_parts = files if name in tables else 1
        random.Random(1).shuffle(rows)
        for part in range(n_parts):
            add_file_atomically(data_dir, name, rows[part::n_parts])
    return str(data_dir)


def add_file_atomically(data_dir, table_name, rows):
    """Add a Parquet file to a table atomically, as a running streaming query requires."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_COLUMNS[table_name], row, strict=True)) for row in rows]
    final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_draft"
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[table_name])), temp_path
    )
    temp_path.rename(final_path)


def _random_timestamp(rng):
    hour = round(rng.choice([2, 12, 19]) + rng.gauss(0, 2)) % 24
    return make_timestamp(
        hour, rng.randrange(60), rng.choice([1, 6, 7, 20]), rng.choice([1, 2, 4])
    )


def _make_edge_case_lines(rng):
    lines = []
    for ticket_id in range(1, 301):
        location = rng.choice(EDGE_CASE_LOCATIONS if ticket_id % 8 == 0 else STORES[:8])
        time = _random_timestamp(rng)
        items = rng.sample(MENU_ITEMS, rng.randrange(4)) + rng.sample(
            EDGE_CASE_ITEMS, rng.choice([0, 0, 1, 2])
        )
        lines += [
            make_line(
                ticket_id,
                item,
                rng.choice([1, 1, 2, 3, 5, 0, -1, None]),
                location,
                time,
            )
            for item in items
        ]
    # Hot keys: one ticket with a third of the lines and no conflicts, and one whose lines all conflict.
    common_items = MENU_ITEMS[:2]
    lines += [
        make_line(
            9001, rng.choice(common_items), 2, rng.choice("123"), _random_timestamp(rng)
        )
        for _ in range(400)
    ]
    lines += [
        make_line(9002, rng.choice(common_items), count, "2", _random_timestamp(rng))
        for count in range(40)
    ]
    lines += [
        *[
            make_line(401, "tea", 1),
            make_line(401, "tea", 2, time=make_timestamp(13)),
            make_line(401),
        ],
        *[
            make_line(402, count=None),
            make_line(402, count=0),
            make_line(403, count=None),
            make_line(403, count=1),
        ],
        *[
            make_line(404, count=1),
            make_line(404, count=2, location=None),
            make_line(405, "fries", 4),
            make_line(405, location="2"),
        ],
        *[
            make_line(406, count=1),
            make_line(406, count=2, location="2"),
            make_line(407, "gift card", 5_000_000_000),
        ],
        *[
            make_line(408, count=55, time=DST_GAP_TIMESTAMP),
            make_line(
                409, time=make_timestamp(23, 59).replace(second=59, microsecond=999_999)
            ),
        ],
        *[
            make_line(2**63 - 1, lat=NAN),
            make_line(-(2**63), lat=None),
            make_line(0, lat=0.0, long=0.0),
        ],
        *[make_line(410, item, 1, "10", make_timestamp(16)) for item in MENU_ITEMS],
        *[
            make_line(None, location="9"),
            make_line(411, None),
            make_line(412, time=None),
            (None,) * 7,
        ],
    ]
    return lines + rng.sample(lines, 60)


def _make_edge_case_updates(rng, lines):
    changed = [
        make_line(
            ticket_id,
            item,
            rng.choice([0, 4, None]),
            rng.choice([location, "11"]),
            rng.choice([time, make_timestamp(20)]),
        )
        for ticket_id, item, _, location, time, *_ in rng.choices(lines, k=90)
    ]
    changed += [
        make_line(401, "tea", 3),
        make_line(9002, "burger"),
        make_line(9002, "fries"),
        make_line(7000),
        make_line(7001, location=None),
    ]
    changed += [make_line(7002, count=count) for count in range(8)] + [
        make_line(2**63 - 1, count=3),
        make_line(-(2**63), count=3),
    ]
    updates = [
        (update_id, *values, make_timestamp(4, day=rng.randint(1, 3), month=5))
        for update_id, values in enumerate(changed)
    ]
    return updates + rng.sample(updates, 10)


def _make_edge_case_readings(rng):
    def sample_wait_time():
        return round(
            rng.gauss(3, 1.5) if rng.random() < 0.3 else rng.gauss(10, 0.75), 1
        )

    values = [
        (series_id, sample_wait_time())
        for series_id in [1] * 300 + [2, 3, 4, None] * 50
    ]
    values += [
        (1, None),
        (1, NAN),
        (1, INF),
        (2, -INF),
        (1, 59.0),
        (4, 490.0),
        (6, None),
        (7, 3.5),
        *[(5, 7.5)] * 4,
    ]
    timestamps = [
        None,
        DST_GAP_TIMESTAMP,
        make_timestamp(23, 59),
        make_timestamp(0, day=2),
    ]
    return [
        (
            reading_id,
            series_id,
            x,
            make_timestamp(1, month=6) if series_id == 6 else rng.choice(timestamps),
        )
        for reading_id, (series_id, x) in enumerate(values)
    ]
