"""Tests that traffic jobs run each expensive step once and that fast paths preserve results.

All messages here, including the malformed ones, are synthetic.
"""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import MIDNIGHT_MS
from tests.support import read_json_records, values, view
from tillhouse import schemas
from tillhouse.functions import spelling
from tillhouse.operators import logs, visits
from tillhouse.operators.windows import EVENT_TIME
from tillhouse.plans.replays import REPLAY_SETTINGS
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming import layout, ordering, warehouse
from tillhouse.streaming.jobs import monitors, traffic
from tillhouse.streaming.jobs.logs import ARCHIVE, archive_import, log_split
from tillhouse.streaming.layout import Layout
from tillhouse.streaming.runtime import Mode, await_all


def make_page_topic_layout(tmp_path, views):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages/day.log").write_text("\n".join(map(json.dumps, views)))
    return Layout(
        f"{tmp_path}/out", f"{tmp_path}/state", {layout.PAGE_LOG: f"{tmp_path}/pages"}
    )


def get_first_batch_progress(spark, job, storage):
    (query,) = job.start(spark, storage, replace(REPLAY_SETTINGS, mode=Mode.DRAIN))
    await_all([query])
    return query.recentProgress[0]


@pytest.mark.parametrize(
    "job",
    [traffic.daily_visitors, traffic.bounces, monitors.unique_views],
    ids=lambda job: job.name,
)
def test_job_reads_page_topic_once(spark, tmp_path, job):
    no_device_view = view(3, MIDNIGHT_MS, mid=None, after="home")
    storage = make_page_topic_layout(
        tmp_path, [view(1, MIDNIGHT_MS), view(2, MIDNIGHT_MS + 1), no_device_view]
    )
    assert get_first_batch_progress(spark, job, storage).numInputRows == 3
    assert values(storage.quarantine(job.name).read(spark)) == [
        (3, "no_device", json.dumps(no_device_view))
    ]


def test_adjacent_views_are_buffered_in_one_state_row(spark, tmp_path):
    views = [view(n, MIDNIGHT_MS + 60_000, mid=str(n)) for n in range(50)]
    storage = make_page_topic_layout(tmp_path, views)
    assert (
        get_first_batch_progress(spark, traffic.bounces, storage)
        .stateOperators[0]
        .numRowsUpdated
        == 1
    )
    (tmp_path / "pages/again.log").write_text(json.dumps(views[7]))
    traffic.bounces.run(spark, storage, REPLAY_SETTINGS)
    bounce_records = read_json_records(storage.topic(layout.BOUNCES).path)
    assert sorted(bounce_records, key=lambda record: record["seq"]) == views


def test_state_rows_are_bounded_by_event_count_and_byte_size(spark, monkeypatch):
    events_df = spark.range(600).select(
        F.col("id").alias("seq"),
        F.timestamp_micros("id").alias(EVENT_TIME),
        F.when(F.col("id") < 2, F.lit("x" * 20_000)).alias("text"),
    )
    assert values(
        ordering.buffer_until_window_close(events_df.union(events_df), 5_000), "seq"
    ) == [*range(600)]
    monkeypatch.setattr(F, "inline", lambda array_col: F.size(array_col).alias("size"))
    assert values(ordering.buffer_until_window_close(events_df, 5_000), "size") == [
        1,
        1,
        88,
        254,
        256,
    ]


def test_string_rewrite_fast_path_matches_full_json_parsing(spark, monkeypatch):
    def make_log_json(common=None, **overrides):
        page = {"item": 'é"\\', "page_id": "home"}
        displays = [{"item": "1,{", "order": 1}, {"item": None, "pos_id": -2}]
        base_fields = {
            "common": {"mid": "a", "is_new": "7", **(common or {})},
            "page": page,
        }
        return json.dumps({**base_fields, "displays": displays, "ts": 5, **overrides})

    fast_path_logs = [
        make_log_json(),
        make_log_json({"vc": "}"}, ts="6"),
        make_log_json(start=None, actions=[{"displays": 1}, 2]),
    ]
    fast_path_logs += [
        make_log_json().replace('"page"', '"other"'),
        make_log_json().replace('"ts"', '"ts": 1, "ts"'),
    ]
    display_cases = (
        [],
        [{}],
        [3, {"item": "1"}],
        [{"item": "},{"}],
        [{"mid": "b", "extra": [1]}],
        "none",
    )
    fallback_logs = [make_log_json(displays=displays) for displays in display_cases]
    fallback_logs += [
        make_log_json({key: "own"}) for key in ("item", "ts", "page_id", "_seq")
    ]
    fallback_logs += [
        make_log_json(page=page)
        for page in ({}, None, {"page_id": 4}, {"page_id": "a", "x": 1.0})
    ]
    fallback_logs += [
        make_log_json().replace('"ts"', f'"{key}": {{"mid": "c"}}, "ts"')
        for key in ("common", "page")
    ]
    messages = [
        (seq, None, text) for seq, text in enumerate(fast_path_logs + fallback_logs)
    ]
    classified_df = logs.classify_logs(
        logs.judge_logs(spark.createDataFrame(messages, schemas.RAW_MESSAGE))
    )
    flagged_df = visits.flag_new_visitors(classified_df).localCheckpoint()
    assert values(
        flagged_df.where(F.col("message").rlike(spelling.PLAIN_MESSAGE)), "seq"
    ) == [*range(len(fast_path_logs))]

    def collect_normalized_records():
        records_df = logs.display_records(flagged_df).union(
            logs.whole_records(flagged_df, "page")
        )
        return sorted(
            json.dumps(json.loads(record), sort_keys=True)
            for record in values(records_df, "record")
        )

    fast_path_records = collect_normalized_records()
    monkeypatch.setattr(spelling, "PLAIN_MESSAGE", "(?!)()()()()")
    assert fast_path_records == collect_normalized_records() and len(
        fast_path_records
    ) > 2 * len(messages)


def test_sequence_numbers_are_extracted_regardless_of_record_layout(spark, tmp_path):
    lines = [
        '{"_seq":-1,"a":2}',
        '{"a":1,"_seq":2}',
        '{"_seq":"3","a":1}',
        '{"seq":4}',
        "broken",
    ]
    (tmp_path / "records").write_text("\n".join(lines))
    assert values(FolderTopic(str(tmp_path)).positions(spark), "seq") == [
        None,
        -1,
        2,
        3,
        4,
    ]


def test_reconciliation_parses_only_lines_not_published_by_log_split(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "archive").mkdir()
    lines = [json.dumps(view(None, 5)), "broken", '{"common":{"mid":"b"},"ts":6}']
    (tmp_path / "archive/2024-02-20.log").write_text("\n".join(lines))
    storage = Layout(
        f"{tmp_path}/out", f"{tmp_path}/state", {ARCHIVE: f"{tmp_path}/archive"}
    )
    parsed_counts = []

    def count_and_validate_logs(messages_df):
        parsed_counts.append(messages_df.count())
        return logs.judge_logs(messages_df)

    monkeypatch.setattr(warehouse, "judge_logs", count_and_validate_logs)
    for job in (archive_import, log_split):
        job.run(spark, storage, REPLAY_SETTINGS)
        reconciled_df = warehouse.reconcile_archive_lines(spark, storage)
        assert values(reconciled_df, "line_no", "kind", "mid", "ts", "is_first") == [
            (1, "page", "phone", 5, True),
            (2, "invalid", None, None, False),
            (3, "other", "b", 6, True),
        ]
    assert parsed_counts == [3, 1]
