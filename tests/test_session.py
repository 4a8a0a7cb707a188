"""Tests for shared scratch directory cleanup and small single-file input detection."""

import pytest

from ledgerhouse import session
from ledgerhouse.session import (
    is_small_single_file,
    materialize_with_cleanup,
    written_out,
)


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    return tmp_path


def test_nested_jobs_clean_up_intermediates_and_keep_input_and_result(spark, shared):
    input_df = written_out(spark.range(3))

    def run_inner_job():
        return written_out(input_df.filter("id > 0"))

    result_df = materialize_with_cleanup(
        lambda: materialize_with_cleanup(run_inner_job).filter("id < 2")
    )
    assert result_df.collect() == [(1,)] and input_df.count() == 3
    assert len(list(shared.iterdir())) == 2


def test_failed_job_cleans_up_scratch_files(spark, shared):
    def run_failing_job():
        written_out(spark.range(3))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        materialize_with_cleanup(run_failing_job)
    assert list(shared.iterdir()) == []


def test_is_small_single_file_excludes_directories_and_large_files(
    spark, tmp_path, monkeypatch
):
    file_path = tmp_path / "lone.parquet"
    file_path.write_bytes(bytes(spark.sparkContext.defaultParallelism))
    assert is_small_single_file(spark, str(file_path)) and not is_small_single_file(
        spark, str(tmp_path)
    )
    monkeypatch.setattr(session, "ROW_GROUP_BYTES", 1)
    assert not is_small_single_file(spark, str(file_path))
