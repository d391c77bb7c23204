import datetime
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_rows_equal, run_reference_sql
from tests.made_up import make_timestamp, make_line
from tests.stops import calls_of, stopped_at
from tests.test_query_plans import get_final_plan
from tillwise.operators import backfill, corrections, joins, versioned_table
from tillwise.operators.corrections import CorrectedFeatures
from tillwise.operators.tickets import build_features
from tillwise.operators.versioned_table import VersionedTable
from tillwise.plans import maintenance, maintenance_sql
from tillwise.plans.inputs import read_centres
from tillwise.sources.storage import Journal
from tillwise.sources.tables import read_table, create_local_dataframe
from tillwise.streaming.results_sql import TAGGED_TICKETS


def test_merge_result_is_independent_of_update_order_and_batching(
    spark, odd_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    updates_df = read_table(spark, odd_dir, "line_updates")
    corrected = CorrectedFeatures(read_table(spark, odd_dir, "ticket_lines"), out_dir)
    corrected.merge(updates_df.filter("day(received_at) = 3 OR update_id % 2 = 0"))
    corrected.merge(updates_df.filter("day(received_at) < 3"))
    assert_rows_equal(
        corrected.features.read(),
        run_reference_sql(maintenance_sql.CORRECTED_FEATURES, odd_dir),
    )
    assert corrected.features.added(2).filter("NOT updated").isEmpty()


def with_row_counter(df, accumulator):
    """Return the rows unchanged, incrementing the accumulator each time a row is computed."""

    def count_row():
        accumulator.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()())


@pytest.mark.parametrize(
    "limit, passes",
    [(joins.BROADCAST_BYTES, 1), (0, 2)],
    ids=["broadcast", "sampled and salted"],
)
def test_merge_avoids_redundant_history_scans_and_feature_recomputation(
    spark, tmp_path, monkeypatch, limit, passes
):
    lines = [make_line(ticket_id) for ticket_id in range(20)]
    updates = [
        (ticket_id, *make_line(ticket_id, "fries"), make_timestamp(1, day=2))
        for ticket_id in (3, 4, 17)
    ]
    data_dir = made_up.write_tables(
        tmp_path / "data", {"ticket_lines": lines, "line_updates": updates}
    )
    rows_read = spark.sparkContext.accumulator(0)
    rows_built = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(
        corrections,
        "build_features",
        lambda df: with_row_counter(build_features(df), rows_built),
    )
    corrected = CorrectedFeatures(
        with_row_counter(read_table(spark, data_dir, "ticket_lines"), rows_read),
        str(tmp_path / "out"),
    )
    updates_df = read_table(spark, data_dir, "line_updates")

    corrected.merge(updates_df.limit(0))
    rows_read.value = 0
    corrected.merge(updates_df)
    assert (rows_read.value, rows_built.value) == (
        passes * len(lines),
        len(lines) + len(updates),
    )


def test_upsert_handles_incomplete_duplicate_and_conflicting_lines(spark, tmp_path):
    # Synthetic lines and updates with nulls, duplicates and conflicting values.
    lines = [
        make_line(1),
        make_line(1),
        make_line(1, None),
        make_line(1, "salad", time=None),
        make_line(1, "shake", None),
        make_line(None),
    ]
    lines += [
        make_line(2, count=1),
        make_line(2, count=2),
        make_line(3, "tea", 1),
        make_line(3, "tea", 2),
        make_line(4),
    ]
    updates = [
        make_line(1, "fries", None),
        make_line(2, count=5),
        make_line(3),
        make_line(4, None),
        make_line(None),
        make_line(5, count=0),
    ]
    updates = [
        (update_id, *update, make_timestamp(1, day=2))
        for update_id, update in enumerate(updates)
    ]
    data_dir = made_up.write_tables(
        tmp_path / "data", {"ticket_lines": lines, "line_updates": updates * 2}
    )
    merged_df = maintenance.ticket_features_upsert(spark, data_dir)
    assert_rows_equal(
        merged_df, run_reference_sql(maintenance_sql.CORRECTED_FEATURES, data_dir)
    )
    baskets_df = merged_df.selectExpr(
        "ticket_id", "burger", "fries + salad + shake", "updated"
    )
    assert sorted(baskets_df.collect()) == [
        (1, 1, 0, True),
        (2, 5, 0, True),
        (4, 1, 0, False),
        (5, 0, 0, True),
    ]


@pytest.mark.parametrize("commit", [3, 5], ids=["features", "counts"])
def test_interrupted_refresh_leaves_table_readable_and_retry_is_idempotent(
    spark, odd_dir, out_dir, commit
):
    with stopped_at(Journal, "put", commit):
        maintenance.store_segments_refresh(spark, odd_dir, out_dir)
    corrected = CorrectedFeatures(
        read_table(spark, odd_dir, "ticket_lines"), f"{out_dir}/corrected"
    )
    assert not corrected.features.read().isEmpty()
    expected = run_reference_sql(
        maintenance_sql.SEGMENT_COUNTS_BEFORE_AND_AFTER, odd_dir
    )
    assert_rows_equal(
        maintenance.store_segments_refresh(spark, odd_dir, out_dir), expected
    )


def test_rerun_after_late_lines_or_changed_centres_matches_fresh_run(
    spark, tmp_path, out_dir
):
    tables = {
        "ticket_lines": [make_line(1), make_line(2, time=make_timestamp(8))],
        "line_updates": [(1, *make_line(2, "fries"), make_timestamp(1, day=2))],
    }
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    maintenance.store_segments_refresh(spark, data_dir, out_dir)
    changes = {
        "ticket_lines": [
            make_line(1, count=2),
            make_line(2, "salad", time=make_timestamp(8)),
            make_line(3, time=make_timestamp(22)),
        ],
        "segment_centres": [(1, *made_up.make_centre(8))],
    }
    for table_name, rows in changes.items():
        made_up.add_file_atomically(data_dir, table_name, rows)
        expected = run_reference_sql(
            maintenance_sql.SEGMENT_COUNTS_BEFORE_AND_AFTER, data_dir
        )
        assert_rows_equal(
            maintenance.store_segments_refresh(spark, data_dir, out_dir), expected
        )
    expected = run_reference_sql(maintenance_sql.CORRECTED_FEATURES, data_dir)
    assert_rows_equal(
        maintenance.ticket_features_upsert(spark, data_dir, out_dir), expected
    )


def test_stored_parts_are_sorted_and_key_lookup_filters_scan(spark, out_dir):
    table = VersionedTable(
        spark, out_dir, "id bigint, time timestamp_ntz", ["id", "time"]
    )
    table.append(
        0,
        spark.range(1000).selectExpr(
            "id * 7919 % 1000 AS id", "timestamp_ntz'2025-03-09 02:30' AS time"
        ),
    )
    files = sorted(Path(out_dir).glob("rows-*/*.parquet"))
    assert [
        key for file in files for key in pq.read_table(file)["id"].to_pylist()
    ] == list(range(1000))
    matched_df = table.read(
        keys=create_local_dataframe(
            spark, [(5, made_up.DST_GAP_TIMESTAMP)], "id bigint, time timestamp_ntz"
        )
    )
    assert matched_df.count() == 1
    assert re.search(
        r"id#\d+L >= 5.*time#\d+ >= 2025-03-09 02:30", get_final_plan(matched_df)
    )


def test_versioned_table_matches_reference_dict_across_compactions(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(versioned_table, "MAX_PARTS", 3)
    schema = "id bigint, value int"
    rng = random.Random(3)
    table = VersionedTable(spark, out_dir, schema, ["id"])
    state = {key: [rng.randrange(10**9)] for key in range(5000)}
    table.replace(
        0,
        create_local_dataframe(
            spark, [(key, value) for key, (value,) in state.items()], schema
        ),
    )
    for version in range(1, 8):
        updates = {
            key: [version] * rng.randrange(3) for key in rng.sample(range(-5, 15), 6)
        }
        updates_df = create_local_dataframe(
            spark,
            [(key, value) for key, values in updates.items() for value in values],
            schema,
        )
        table.replace(
            version,
            updates_df,
            create_local_dataframe(spark, zip(updates), "id bigint"),
        )
        table.replace(version, updates_df.withColumn("value", updates_df.value + 1))
        removed_rows = sorted(
            (key, value) for key in updates for value in state.get(key, [])
        )
        state |= updates
        assert sorted(table.withdrawn(version).collect()) == removed_rows
        assert sorted(table.read().collect()) == sorted(
            (key, v) for key, values in state.items() for v in values
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    expired = {Path(folder).name for folder in table.expired_folders()}
    assert expired and expired.isdisjoint(
        Path(file).parent.name for v in (6, 7) for file in table.read(v).inputFiles()
    )
    with pytest.raises(ValueError, match="no version 8"):
        table.replace(9, updates_df)


def test_reading_removed_rows_scans_each_part_once(spark, out_dir, monkeypatch):
    schema = "id bigint, value int"
    rows_scanned = spark.sparkContext.accumulator(0)
    original_scan = VersionedTable._scan
    table = VersionedTable(spark, out_dir, schema, ["id"])
    first_batch = [(1, 1), (1, 1), (2, None), (3, 3), (4, 4)]
    second_batch = [(1, 5), (1, 5), (9, None)]
    table.replace(0, create_local_dataframe(spark, first_batch, schema))
    table.replace(
        1,
        create_local_dataframe(spark, second_batch, schema),
        create_local_dataframe(spark, [(2,)], "id bigint"),
    )
    table.replace(2, create_local_dataframe(spark, [], schema))
    assert table.withdrawn(2).isEmpty()

    monkeypatch.setattr(
        VersionedTable,
        "_scan",
        lambda self, parts: with_row_counter(original_scan(self, parts), rows_scanned),
    )
    assert table.withdrawn(0).isEmpty() and rows_scanned.value == 0
    assert sorted(table.withdrawn(1).collect()) == [(1, 1), (1, 1), (2, None)]
    assert rows_scanned.value == len(first_batch) + len(second_batch) + 1


def list_files_by_day(path):
    return {
        day_dir.name[-10:]: sorted(day_dir.glob("*.parquet"))
        for day_dir in Path(path).glob("order_date=*")
    }


def test_interrupted_range_backfill_completes_without_rewriting_committed_days(
    spark, odd_dir, out_dir
):
    lines_df = read_table(spark, odd_dir, "ticket_lines")
    model = read_centres(spark, odd_dir)
    backfill.backfill(lines_df, model, out_dir, last=datetime.date(2025, 1, 6))
    second_range = {"first": datetime.date(2025, 1, 7), "days_per_commit": 30}
    with stopped_at(Journal, "add", 2), calls_of(Journal, "add") as commits:
        backfill.backfill(lines_df, model, out_dir, **second_range)
    committed_files = {
        day: files
        for day, files in list_files_by_day(out_dir).items()
        if day <= commits[0][1]["through"]
    }
    backfill.backfill(lines_df, model, out_dir, **second_range)

    assert (
        len(committed_files) > 2
        and committed_files.items() <= list_files_by_day(out_dir).items()
    )
    stored_df = backfill.read_tagged_days(spark, out_dir).drop(
        "squared_distance", "order_date"
    )
    assert_rows_equal(stored_df, run_reference_sql(TAGGED_TICKETS, odd_dir))


def test_backfill_rerun_overwrites_only_requested_partitions_even_if_now_empty(
    spark, tmp_path, out_dir
):
    daily_lines = [make_line(day, time=make_timestamp(9, day=day)) for day in (1, 2, 3)]
    data_dir = made_up.write_tables(tmp_path / "data", {"ticket_lines": daily_lines})
    date_range = {"first": datetime.date(2025, 1, 2), "last": datetime.date(2025, 1, 3)}
    maintenance.daily_tagging_backfill(spark, data_dir, out_dir)
    maintenance.daily_tagging_backfill(spark, data_dir, out_dir, **date_range)
    made_up.add_file_atomically(
        data_dir,
        "ticket_lines",
        [
            make_line(8),
            make_line(9, time=make_timestamp(9, day=2)),
            make_line(3, count=2),
        ],
    )
    summary_df = maintenance.daily_tagging_backfill(
        spark, data_dir, out_dir, **date_range
    )
    assert sorted((row.order_date.day, row.n_rows) for row in summary_df.collect()) == [
        (1, 1),
        (2, 2),
    ]
