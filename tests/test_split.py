"""Tests for how the log split job publishes a backlog to its three output topics."""

from tests.support import make_message, view, write_history
from tillhouse.plans import replays
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming.jobs import logs


def test_publishers_push_kind_filter_down_to_staging_table_scan(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        FolderTopic, "publish", lambda _, df, __: df.explain("formatted")
    )
    history_dir = write_history(tmp_path, ods_log=[make_message(1, view(1, 0))])
    replays.replay(spark, history_dir, logs.log_split)
    plans = capsys.readouterr().out
    assert "EqualTo(kind,start)" in plans and "EqualTo(kind,page)" in plans
    assert "ExistingRDD" not in plans
