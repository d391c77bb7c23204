from pathlib import Path

import pytest

from tests import made_up
from tests.compare import assert_rows_equal, records
from tillwise.plans import features, ingest
from tillwise.session import build_session
from tillwise.sources.csv_files import write_csv
from tillwise.sources.storage import (
    Journal,
    truncate_lineage,
    resolve_output_folder,
    scratch_folder,
    get_shared_folder,
)
from tillwise.sources.tables import (
    LINE_SCHEMA,
    collect_model,
    read_lines,
    read_table,
    create_local_dataframe,
)
from tillwise.sources.till_csv import parse_till_lines


def test_parser_assigns_status_to_each_till_line(spark):
    parsed = records(
        parse_till_lines(
            create_local_dataframe(
                spark, zip(made_up.TILL_LINE_STATUSES), "raw_line string"
            )
        )
    )
    assert {
        row["raw_line"]: row["status"] for row in parsed
    } == made_up.TILL_LINE_STATUSES
    assert list(parsed[0].values())[2:] == [
        1,
        "burger",
        2,
        "3",
        made_up.DST_GAP_TIMESTAMP,
        31.5,
        -41,
    ]
    assert list(parsed[2].values())[2:6] == [-(2**63), 'a "b", c', -7, " 3"]


def test_ingest_writes_valid_lines_and_quarantines_invalid_raw_lines(
    spark, odd_dir, out_dir
):
    ingest.ingest_till_exports(spark, odd_dir, out_dir)
    invalid_lines = {
        raw: status
        for raw, status in made_up.TILL_LINE_STATUSES.items()
        if status in ("malformed", "incomplete")
    }
    assert (
        dict(
            spark.read.parquet(f"{out_dir}/till_quarantine")
            .select("raw_line", "status")
            .collect()
        )
        == invalid_lines
    )
    assert read_lines(spark, f"{out_dir}/till_lines").count() == 2 * list(
        made_up.TILL_LINE_STATUSES.values()
    ).count("ok")


def test_load_ticket_lines_is_idempotent(spark, odd_dir, out_dir):
    ingest.load_ticket_lines(spark, odd_dir, out_dir)
    stored_count = (
        ingest.load_ticket_lines(spark, odd_dir, out_dir)
        .groupBy()
        .sum("copies")
        .first()[0]
    )
    assert stored_count == read_table(spark, odd_dir, "ticket_lines").count()


def test_rows_excluded_from_features_are_quarantined_with_reason(
    spark, odd_dir, out_dir
):
    features.ticket_features(spark, odd_dir, out_dir)
    tickets_df = spark.read.parquet(f"{out_dir}/tickets")
    conflicting = (
        tickets_df.filter("status != 'ok'")
        .select("ticket_id", "status")
        .distinct()
        .collect()
    )
    assert sorted(conflicting) == [
        (ticket_id, "conflicting_counts") for ticket_id in (401, 403, 406, 9002)
    ]
    incomplete_df = spark.read.parquet(f"{out_dir}/set_aside/incomplete_lines")
    assert dict(incomplete_df.select("ticket_id", "status").collect()) == {
        None: "null_ticket_id",
        411: "null_item_name",
        404: "null_location",
        412: "null_order_timestamp",
    }


def test_locations_missing_from_saved_vocabulary_are_quarantined(
    spark, sample_dir, odd_dir, out_dir
):
    known_locations = {
        row.location
        for row in features.onehot_vocabulary(spark, sample_dir, out_dir).collect()
    }
    encoded_df = features.onehot_encode_new_lines(
        spark, odd_dir, out_dir, vocabulary_path=f"{out_dir}/store_vocabulary"
    )
    unmatched_ids = sorted(
        row.update_id
        for row in encoded_df.collect()
        if row.location not in known_locations
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/set_aside/unknown_locations")
    assert (
        unmatched_ids
        and sorted(row.update_id for row in quarantined_df.collect()) == unmatched_ids
    )


def test_csv_round_trip_preserves_edge_case_strings_and_timestamps(spark, out_dir):
    # Synthetic edge cases for CSV quoting, escaping and encoding.
    texts = [*made_up.EDGE_CASE_LOCATIONS, *made_up.EDGE_CASE_ITEMS, None]
    texts += [
        '"',
        '""',
        '"a',
        "#",
        "\t",
        "a\r\nb",
        "a\rb",
        "\\N",
        "a\0b",
        "\0",
        "\ufeffa",
        "a\u2028b",
        '\\"',
    ]
    timestamp = made_up.DST_GAP_TIMESTAMP.replace(microsecond=1)
    df = create_local_dataframe(
        spark,
        [(text, timestamp, 0.1 + 0.2) for text in texts],
        "a string, b timestamp_ntz, c double",
    )
    assert_rows_equal(write_csv(df.coalesce(2), out_dir), df, tolerance=0)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_read_lines_enforces_schema_for_each_format(spark, out_dir, file_format):
    lines_df = create_local_dataframe(
        spark,
        [made_up.make_line(1, location="3", time=made_up.DST_GAP_TIMESTAMP)],
        LINE_SCHEMA,
    )
    source_df = lines_df.withColumn(
        "location", lines_df.location.cast("int")
    ).selectExpr("0 AS extra", *reversed(lines_df.columns))
    source_df.write.option("header", True).save(out_dir, file_format)
    assert_rows_equal(read_lines(spark, out_dir, file_format), lines_df)


def test_missing_column_error_includes_column_name(spark, out_dir):
    create_local_dataframe(spark, [made_up.make_line(1)], LINE_SCHEMA).drop(
        "lat"
    ).write.parquet(f"{out_dir}/ticket_lines.parquet")
    with pytest.raises(ValueError, match=r"lacks the column\(s\) lat"):
        ingest.load_ticket_lines(spark, out_dir)


def test_collect_model_rejects_table_over_row_limit(spark):
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_model(spark.range(6), limit=5)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_journal_is_append_only(spark, out_dir):
    journal = Journal(spark, out_dir)
    assert journal.latest() is None
    journal.add({"value": 0.1 + 0.2})
    journal.add({"value": "🍔"})
    with pytest.raises(FileExistsError):
        journal.put(0, {})
    assert (journal.get(0), journal.latest()) == ({"value": 0.1 + 0.2}, {"value": "🍔"})
    for length in range(2, 10):
        assert journal.length() == length
        journal.add({})


@pytest.fixture
def shared(spark, tmp_path):
    """Temporarily set the shared checkpoint directory on the already running session."""
    original_dir = get_shared_folder(spark)
    build_session(settings={"spark.checkpoint.dir": str(tmp_path)})
    yield tmp_path
    build_session(settings={"spark.checkpoint.dir": original_dir})


def test_outputs_and_checkpoints_use_configured_shared_folder(spark, shared):
    assert Path(resolve_output_folder(spark, None)).parent == shared
    first_df = truncate_lineage(spark.range(3))
    second_df = truncate_lineage(spark.range(4))
    assert len(list(shared.iterdir())) == 1 and len(list(shared.glob("*/rdd-*"))) == 2
    assert (first_df.count(), second_df.count()) == (3, 4)


def test_cleanup_removes_only_scratch_folder(spark, shared):
    (shared / "kept").touch()
    with scratch_folder(spark) as scratch_dir:
        Path(scratch_dir).mkdir()
    assert (shared / "kept").exists() and not Path(scratch_dir).exists()
