"""Tests for the corpus job CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from coverlake.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_full_result_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "counts")
    main(["token_counts", small_dir, output_path])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["source_mix", small_dir, output_path])

    input_rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    output_rows = pq.read_table(output_path).to_pylist()
    expected = [
        (row["doc_id"], len((row["text"] or "").encode())) for row in input_rows
    ]
    assert sorted((row["doc_id"], row["n_bytes"]) for row in output_rows) == sorted(
        expected
    )
