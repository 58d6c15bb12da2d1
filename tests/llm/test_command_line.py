"""Tests for the command-line interface of the corpus jobs."""

import pytest

from wagebasket.llm.__main__ import JOBS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(job.__name__ in help_words for job in JOBS)


def test_job_writes_all_result_rows(spark, medium, documents, tmp_path):
    main(["secret_findings", medium, f"{tmp_path}/secrets"])
    assert spark.read.parquet(f"{tmp_path}/secrets").count() == len(documents)
