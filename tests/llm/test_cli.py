"""Tests for the corpus job CLI."""

from larder.llm.cli import main
from larder.llm.token_files import read_token_files
from larder.storage.store import Store
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import rows


def test_job_commits_result_and_token_files(spark, odd_corpus, output_dir):
    assert (
        main(["coded_token_files", "--input", odd_corpus, "--output", output_dir]) == 0
    )
    run = Store(spark, output_dir).latest()
    result_rows = rows(run.read("result"), "doc_id", "start")
    assert len(result_rows) == len(EDGE_CASE_DOCUMENTS)
    assert (
        rows(read_token_files(spark, f"{run.path}/files"), "doc_id", "start")
        == result_rows
    )


def test_missing_corpus_reports_failure(spark, tmp_path, output_dir, caplog):
    assert main(["merkle_trees", "--input", str(tmp_path), "--output", output_dir]) == 1
    assert "documents.parquet" in caplog.text
