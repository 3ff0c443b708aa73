"""Tests for the temporary staging tables that hold backlog batches for their writers."""

from dataclasses import replace

import pytest

from tests.support import values, view, write_history
from tillhouse.plans import replays
from tillhouse.sources import files
from tillhouse.streaming.jobs import monitors


def test_backlog_is_read_from_staging_table_deleted_after_batch(spark, tmp_path):
    input_files = []

    def record_input_files(batch_df, _):
        assert not batch_df.is_cached
        input_files.extend(batch_df.inputFiles())

    def build_flows(run):
        return [
            replace(flow, write=record_input_files)
            for flow in monitors.unique_views.flows(run)
        ]

    history_dir = write_history(tmp_path, page_log=[view(1, 0), view(2, 0)])
    replays.replay(
        spark, history_dir, replace(monitors.unique_views, flows=build_flows)
    )
    assert input_files and not any(files.exists(spark, path) for path in input_files)


def test_failure_deletes_staging_table_and_keeps_other_tables(spark):
    materialized_df = files.materialize(spark.range(2))
    with pytest.raises(InterruptedError), files.staged(materialized_df) as staged_df:
        staged_files = staged_df.inputFiles()
        raise InterruptedError
    assert staged_files and not any(files.exists(spark, path) for path in staged_files)
    assert values(materialized_df, "id") == [0, 1]
