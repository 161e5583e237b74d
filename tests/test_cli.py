"""Tests for the command-line interface."""

import pytest

from filmloom.cli import main
from filmloom.plans import all_jobs
from filmloom.sinks.collections import DocumentStore
from filmloom.streaming.documents import QueueLoad
from tests.small_catalogue import TABLES
from tests.support import values, write_rows


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(all_jobs())
    assert all(description.endswith(".") for _, description in listed_jobs)


def test_run_passes_options_to_job(spark, small_dir, target):
    main(["run", "facet_terms", small_dir, "size=1", "--output", target])
    assert values(spark.read.parquet(target)) == [(1, "Drama", 2)]


def test_run_rejects_unknown_option(small_dir):
    with pytest.raises(SystemExit, match="no option colour"):
        main(["run", "facet_terms", small_dir, "colour=red"])


def test_sync_loads_directory_into_document_store(spark, small_dir, target):
    main(
        ["sync", small_dir, target, "--state", target, "--cycles", "2", "--pause", "0"]
    )
    movies_df = DocumentStore(spark, target).documents("movies")
    assert values(movies_df, "id") == ["f1", "f2", "f3", "f4"]


def test_follow_processes_backlog_in_bounded_micro_batches(
    spark, small_dir, tmp_path, target
):
    for i, message in enumerate(TABLES["load_queue"][2:4]):
        write_rows(tmp_path / "load_queue" / f"{i}.parquet", "load_queue", [message])
    main(
        ["follow", "load_queue", small_dir, str(tmp_path), target, "--batch-bytes", "1"]
    )
    job = QueueLoad(spark, target)
    assert values(job.result(), "id") == ["f1", "g1"]
    assert job.loader.rejects.version() == 1
