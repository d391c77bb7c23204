import os
import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import generate_text, table
from tests.stops import calls_of, stopped_at
from tillwise.llm import reports
from tillwise.llm.__main__ import main
from tillwise.llm.corpus import SCHEMAS, read_corpus_table
from tillwise.llm.decontamination import find_overlaps
from tillwise.llm.line_templates import find_recurring_lines
from tillwise.llm.near_duplicates.classes import find_duplicate_classes


def test_pipeline_applies_every_stage(spark, corpus_dir, corpus, out_dir):
    blocks = corpus_pipeline.run(spark, corpus_dir, out_dir).collect()
    stage_outputs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        docs.dtypes == read_corpus_table(spark, corpus_dir, "documents").dtypes
        for docs in stage_outputs
    )
    high_quality, line_deduped, near_deduped, decontaminated = (
        {row.doc_id: row for row in docs.collect()} for docs in stage_outputs
    )

    assert (
        decontaminated.keys()
        < near_deduped.keys()
        < line_deduped.keys()
        <= high_quality.keys()
    )
    assert len(decontaminated) > 0.55 * len(corpus["documents"])
    assert not any(
        label["doc_id"] in high_quality
        for label in corpus["labels"]
        if not label["quality"]
    )
    assert (
        find_recurring_lines(stage_outputs[1]).count()
        < find_recurring_lines(stage_outputs[0]).count() / 50
    )
    assert all(row.n_chars == len(row.text) > 0 for row in line_deduped.values())
    assert (
        find_duplicate_classes(stage_outputs[2]).where("doc_id != class_id").isEmpty()
    )
    assert find_overlaps(
        stage_outputs[3], read_corpus_table(spark, corpus_dir, "benchmark")
    ).isEmpty()

    n_words = sum(len(row.text.split()) for row in decontaminated.values())
    assert sum(block.n_words for block in blocks) == pytest.approx(n_words, abs=10)
    assert all(
        block.text.split()[0] in decontaminated[block.doc_ids[0]].text
        for block in blocks
    )
    assert all(
        decontaminated[doc_id].source == block.source
        for block in blocks
        for doc_id in block.doc_ids
    )


EDGE_CASE_ROWS = [
    (doc_id, text, None, None, None)
    for doc_id, text in [
        (-1, None),
        (-2, ""),
        (-3, generate_text(1, 50_000)),
        (-4, generate_text(2)),
        (-4, generate_text(2)),
        (None, generate_text(3)),
    ]
]
EXPECTED_IDS_BY_STAGE = {
    "quality": [-3, -4, -4, None],
    "line_dedup": [-1, -2, -3, -4, -4, None],
    "near_dedup": [-2, -3, -4, None],
    "decontamination": [-1, -2, -3, -4, -4, None],
}


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, corpus_dir, name, stage):
    docs = table(spark, EDGE_CASE_ROWS, SCHEMAS["documents"]).selectExpr(
        "*", "'mine' AS dropped_lines"
    )
    result = stage(spark, docs, corpus_dir)
    if name in EXPECTED_IDS_BY_STAGE:
        assert result.dtypes == docs.dtypes
        assert Counter(result.select("doc_id", "dropped_lines").collect()) == Counter(
            (n, "mine") for n in EXPECTED_IDS_BY_STAGE[name]
        )
    else:
        assert result.groupBy().sum("n_words").first()[0] == 50_060
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()


def test_failed_run_resumes_from_last_completed_stage_and_is_not_overwritten(
    spark, sample_dir, tmp_path
):
    failed_dir = str(tmp_path / "stopped")
    resumed_dir = str(tmp_path / "resumed")
    with stopped_at(corpus_pipeline, "drop_contaminated", 1):
        corpus_pipeline.run(spark, sample_dir, failed_dir)
    os.makedirs(f"{failed_dir}/decontamination/_temporary")
    blocks = corpus_pipeline.run(
        spark, sample_dir, resumed_dir, resume_from=failed_dir
    ).collect()
    assert sorted(os.listdir(resumed_dir)) == ["decontamination", "mixing"]
    assert blocks and sorted(blocks) == sorted(
        corpus_pipeline.run(spark, sample_dir).collect()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(spark, sample_dir, failed_dir)


def test_cli_forwards_blocklist_path(spark, sample_dir, tmp_path, out_dir):
    (tmp_path / "blocked.txt").write_text("example.org\n")
    main(
        [
            "url_verdicts",
            sample_dir,
            out_dir,
            "--blocklist-path",
            str(tmp_path / "blocked.txt"),
        ]
    )
    matches_df = (
        spark.read.parquet(out_dir).select("listed_as", "verdict").dropna().distinct()
    )
    assert matches_df.collect() == [("example.org", "block")]


def test_cli_runs_job(spark, corpus_dir, corpus, out_dir):
    main(["document_fingerprints", corpus_dir, out_dir])
    assert spark.read.parquet(out_dir).where(
        "sketch.digest IS NOT NULL"
    ).count() == len(corpus["documents"])


@pytest.mark.parametrize(
    "job",
    [
        reports.secret_scan,
        reports.source_mix,
        reports.line_dedup,
        reports.document_fingerprints,
    ],
)
def test_sql_only_jobs_use_no_python_udfs_or_cross_joins(spark, sample_dir, job):
    with calls_of(type(spark.range(0)), "checkpoint") as checkpoint_calls:
        result = job(spark, sample_dir)
    for df, *_ in [*checkpoint_calls, [result]]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
