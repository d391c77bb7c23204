from collections import Counter
from pathlib import Path

import pytest

from tests.test_jobs_against_sql import REFERENCE_SQL
from tests.test_segmentation import read_csv_report
from tillwise import cli
from tillwise.columns import KMEANS_LABEL
from tillwise.plans import segmentation
from tillwise.streaming import readings, segments

# Expected row counts for jobs that return their initial model on empty input.
INITIAL_MODEL_COUNTS = {readings.stream_em_online: 1, segments.stream_kmeans_online: 3}


@pytest.mark.parametrize(
    "job", [job for job in cli.discover_jobs().values() if job not in REFERENCE_SQL]
)
def test_jobs_handle_empty_tables(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == INITIAL_MODEL_COUNTS.get(job, 0)


def test_job_accepts_parameters_as_cli_options(spark, odd_dir, out_dir):
    options = [
        "--first",
        "2025-01-06",
        "--last",
        "2025-01-07",
        "--out-dir",
        out_dir,
        "--result",
        f"{out_dir}/result",
    ]
    cli.main(["daily_tagging_backfill", odd_dir, *options])
    assert {
        row.order_date.day for row in spark.read.parquet(f"{out_dir}/result").collect()
    } == {6, 7}


def test_fit_column_accepts_any_csv_column(spark, tmp_path, out_dir, capsys):
    (tmp_path / "waits.csv").write_text("order,wait time\na,0\nb,2\nc,100\nd,102\ne,\n")
    options = ["--file-format", "csv", "--column", "wait time", "--keep", "order"]
    options += ["--start", "0", "100", "1", "1", "0.5", "--max-iterations", "2"]
    cli.main(["fit_column", str(tmp_path / "waits.csv"), out_dir, *options])
    assert "capped" in capsys.readouterr().out
    assert spark.read.parquet(f"{out_dir}/gamma_trace").count() == 4 * 2


def test_segment_accepts_any_input_path(spark, sample_dir, out_dir):
    cli.main(["segment", f"{sample_dir}/ticket_lines.parquet", out_dir, "--seed", "7"])
    assert all(
        Path(out_dir, report).is_dir() for report in segmentation.REPORTS.values()
    )


def test_segment_accepts_k_method_menu_and_stores_options(spark, sample_dir, out_dir):
    options = [
        "--k",
        "4",
        "--method",
        "random",
        "--menu",
        "soda",
        "burger",
        "--stores",
        "2",
        "north_1",
    ]
    cli.main(["segment", f"{sample_dir}/ticket_lines.parquet", out_dir, *options])
    profile = read_csv_report(out_dir, "cluster_summary")
    tagged = read_csv_report(out_dir, "clustering_output")
    assert list(profile[0]) == [
        KMEANS_LABEL,
        "soda",
        "burger",
        "hour",
        "store_2",
        "store_north_1",
    ]
    counts = Counter(row[KMEANS_LABEL] for row in tagged if row["store"] == "2")
    assert len(counts) == 4 and counts == {
        row[KMEANS_LABEL]: int(row["store_2"]) for row in profile
    }
    dominant = {
        row[KMEANS_LABEL]
        for row in read_csv_report(out_dir, "store_locations")
        if row["store"] == "2"
    }
    assert dominant == {
        label for label, size in counts.items() if size == max(counts.values())
    }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
