"""Tests for the corpus jobs and pipeline on sample tables, edge-case rows and empty tables."""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from rollcall.llm import jobs, jobs_sql
from rollcall.llm.__main__ import main
from tests.llm.support import (
    documents,
    edge_case_rows,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PER_DOCUMENT_JOBS = [
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.exact_duplicates,
    jobs.content_quality,
    jobs.language_model_scores,
    jobs.license_findings,
    jobs.languages,
]
ALL_JOBS = [
    *PER_DOCUMENT_JOBS,
    jobs.packed_pieces,
    jobs.page_texts,
    jobs.source_mix,
    corpus_pipeline.run,
]


def write_documents(spark, data_dir, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


def run_concurrently(spark, job_functions, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(lambda job: job(spark, data_dir).collect(), job_functions))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES),
        (jobs.content_quality, jobs_sql.CONTENT_QUALITY_FIXED_PART),
        (jobs.license_findings, jobs_sql.LICENSE_FINDINGS_FIXED_PART),
    ],
    ids=["exact_duplicates", "content_quality", "license_findings"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(statement))
    assert_same_rows(job(spark, sample_dir).select(expected.column_names), expected)


def test_cli_writes_job_output_without_labels_table(spark, tmp_path):
    documents(spark, edge_case_rows()).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "content_quality",
            "--data-dir",
            str(tmp_path),
            "--output",
            f"{tmp_path}/verdicts",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert output_df.count() == len(edge_case_rows()) and output_df.columns[6:] == [
        "base_failed",
        "kept",
        "content_share",
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = jobs.languages(spark, sample_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet").drop("url")
    for row in (
        jobs.page_texts(spark, sample_dir).join(pages_df, "page_id", "right").collect()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_per_document_jobs_return_one_result_per_edge_case_row(spark, tmp_path):
    for rows in run_concurrently(
        spark, PER_DOCUMENT_JOBS, write_documents(spark, tmp_path, edge_case_rows())
    ):
        assert Counter(row.doc_id for row in rows) == Counter(
            doc_id for doc_id, *_ in edge_case_rows()
        )


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    assert not any(
        run_concurrently(spark, ALL_JOBS, write_documents(spark, tmp_path, []))
    )


def test_jobs_handle_all_null_rows(spark, tmp_path):
    results = run_concurrently(
        spark, ALL_JOBS, write_documents(spark, tmp_path, [(None,), (None,)])
    )
    assert [len(rows) for rows in results[:-2]] == [2] * (
        len(ALL_JOBS) - 2
    ) and results[-1] == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, plain_ids):
    uppercase_duplicate = (40, edge_case_rows()[6][1].upper(), "en", "s0")
    data_dir = write_documents(
        spark, tmp_path, [*edge_case_rows(), uppercase_duplicate]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert id_counts[0] - id_counts[1] == Counter([20, 21, 22, None])
    assert id_counts[1] - id_counts[2] == Counter([1, 27, None, -5])
    assert id_counts[2] - id_counts[3] == Counter([40])
    assert id_counts[4].keys() < id_counts[3].keys() and max(id_counts[4].values()) > 1

    packed_df = (
        corpus_pipeline.run(spark, data_dir)
        .groupBy("position", "doc_id")
        .sum("length")
        .drop("position")
    )
    assert sorted_rows(packed_df) == sorted_rows(
        (row.doc_id, len(plain_ids(row.text)) + 1) for row in docs.collect()
    )
