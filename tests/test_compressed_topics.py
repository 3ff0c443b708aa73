"""Test directory-backed topics with gzip-compressed records."""

import gzip
import json
from pathlib import Path

from tests.support import make_message, view, write_history
from tillhouse.plans import replays
from tillhouse.streaming import layout
from tillhouse.streaming.jobs import logs, traffic


def test_replayed_jobs_write_full_records_with_gzip(spark, tmp_path):
    page = {**view(1, 0), "displays": [{"item": "7"}]}
    history_dir = write_history(tmp_path, ods_log=[make_message(1, page)])
    replay_layout = replays.replay(spark, history_dir, logs.log_split, traffic.bounces)
    part_files = Path(
        replay_layout.topic(layout.BOUNCES).path.removeprefix("file:")
    ).glob("batch-*/part-*")
    lines = b"".join(
        gzip.decompress(part_file.read_bytes()) for part_file in part_files
    ).splitlines()
    expected = {**page, "common": {"mid": "phone", "is_new": "1"}, "_seq": 1}
    assert list(map(json.loads, lines)) == [expected]
