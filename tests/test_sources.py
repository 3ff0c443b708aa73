"""Tests for file utilities, topics, output tables and JDBC sources and sinks."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import DAY_MS
from tests.support import read_json_records, values, view
from tillhouse import schemas
from tillhouse.schemas import LONG, MONEY, TEXT, build_struct
from tillhouse.sources import files, jdbc
from tillhouse.sources.compaction import CompactedTopic
from tillhouse.sources.dimension_store import DimensionStore
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.tables import AppendTable, KeyedTable, helper
from tillhouse.sources.topics import FolderTopic, KafkaTopic, StoredTopic, open_topic

ID_NAME_SCHEMA = build_struct(id=LONG, name=TEXT)
NOON = "2024-02-20 12:00:00"
EVENING = "2024-02-20 20:00:05"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(str(tmp_path), ID_NAME_SCHEMA)
    with pytest.raises(Exception, match="staged failure"):
        table.append(
            spark.range(1).withColumn("name", F.raise_error("staged failure")), 0
        )
    assert values(table.read(spark)) == []
    for _ in range(2):
        table.append(spark.range(1), 0)
    assert values(table.read(spark)) == [(0, None)]


@pytest.mark.parametrize("name", ["..", "../up", "a/b", "_hidden", "", "a*", "a-2a-"])
def test_escaped_name_is_a_single_non_hidden_path_segment(name):
    segment = files.escape_path_segment(name)
    assert segment and not segment.startswith("_") and not set(segment) & set("./*")
    assert segment != files.escape_path_segment(segment + "*")


def test_temp_path_requires_shared_storage_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(files, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(files, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        files.new_temp_path(spark, "anything")


def test_keyed_table_keeps_latest_row_across_merges(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ID_NAME_SCHEMA, ["id"], merge_every=2)
    batches = [{1: "a", None: "b"}, {1: None}, {None: "c", 2: "d"}, {2: "e"}]
    batches += [{}, {1: "f"}, {3: "g"}]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows.items(), ID_NAME_SCHEMA), batch_id)
        table.upsert(
            spark.createDataFrame([(1, "a repeated batch is ignored")], ID_NAME_SCHEMA),
            batch_id,
        )
        expected |= rows
        assert Counter(values(table.read(spark))) == Counter(expected.items())
    active_paths = set(map(str, tmp_path.glob("*-level-*"))) - set(
        table.superseded(spark)
    )
    assert sorted(path[-10:] for path in active_paths) == [
        "3-level-02",
        "5-level-01",
        "6-level-00",
    ]
    assert values(table.read_range(spark.range(2, 4), "id")) == [(2, "e"), (3, "g")]


def test_keyed_table_selects_latest_row_by_ordering_column(spark, tmp_path):
    schema = build_struct(id=LONG, name=TEXT, seq=LONG)
    table = KeyedTable(str(tmp_path), schema, ["id"], newest_by="seq")
    for batch_id, row in enumerate(
        [(1, "initial", None), (1, "new", 9), (1, "old", 5)]
    ):
        table.upsert(spark.createDataFrame([row], schema), batch_id)
    assert values(table.read(spark)) == [(1, "new", 9)]


def test_upsert_after_many_batches_avoids_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(str(tmp_path), ID_NAME_SCHEMA, ["id"])
    table.upsert(spark.createDataFrame([(1, "first")], ID_NAME_SCHEMA), 0)
    entry = table.state(spark)
    for commit_number in range(2, 30_001):
        commit_path = (
            tmp_path / f"_journal/{commit_number // 1000:07d}/{commit_number:010d}.json"
        )
        commit_path.parent.mkdir(exist_ok=True)
        commit_path.write_text(
            json.dumps(entry | {"number": commit_number, "batch": commit_number - 1})
        )

    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(files, "children")
    table.upsert(spark.createDataFrame([(2, "last")], ID_NAME_SCHEMA), 30_000)
    assert len(exists_calls) <= 32
    assert values(table.read(spark)) == [(1, "first"), (2, "last")]


def test_commit_log_detects_concurrent_writer(spark, tmp_path):
    commit_log = CommitLog(str(tmp_path))
    base_entry = commit_log.latest(spark)
    commit_log.add(spark, base_entry, writer=1)
    with pytest.raises(OSError, match="second writer"):
        commit_log.add(spark, base_entry, writer=2)


def test_dimension_store_keeps_latest_value_per_column(spark, tmp_path):
    def make_routed_change(seq, **fields):
        payload = {"id": 1, **fields}
        return {"seq": seq, "sink_table": "t", "sink_columns": ",".join(payload)} | {
            "payload": json.dumps(payload)
        }

    store = DimensionStore(str(tmp_path))
    first_batch = [
        make_routed_change(1, name="old", price=1),
        make_routed_change(10, price=3),
    ]
    for batch_id, changes in enumerate(
        [first_batch, [make_routed_change(5, name="new", price=2)]]
    ):
        store.apply(spark.createDataFrame(changes, schemas.ROUTED_CHANGE), batch_id)
    cells = dict(values(store.cells(spark), "column_name", "cell"))
    assert cells == {"id": "1", "name": "new", "price": "3"}


def test_compaction_keeps_each_row_once_and_skips_unchanged_partitions(
    spark, tmp_path, monkeypatch
):
    compacted_topic = CompactedTopic(f"{tmp_path}/topic", f"{tmp_path}/history")

    def publish(batch_id, *pages):
        pages_df = spark.createDataFrame(list(pages), schemas.PAGE_EVENT).coalesce(1)
        FolderTopic(compacted_topic.topic).publish(pages_df, batch_id)

    def compact_and_list_files():
        compacted_topic.compact(spark)
        return set(map(Path, compacted_topic.table.read(spark).inputFiles()))

    publish(0, view(1, 0), view(2, DAY_MS), view(3, None))
    files_before = compact_and_list_files()
    publish(1, view(4, 1), view(5, None))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(CommitLog, "add")
        compact_and_list_files()
    assert values(compacted_topic.read(spark), "seq") == [1, 2, 3, 4, 5]
    files_after = compact_and_list_files()
    assert values(compacted_topic.table.read(spark), "seq") == values(
        compacted_topic.read(spark), "seq"
    )
    assert values(compacted_topic.read(spark), "seq") == [1, 2, 3, 4, 5]
    assert [path.parent.name for path in files_before & files_after] == [
        "dt=1970-01-02"
    ]
    assert len(files_after) == 3 and compact_and_list_files() == files_after
    assert (
        len(compacted_topic.retired(spark)) == 2
        and len(compacted_topic.table.superseded(spark)) == 4
    )


def test_topic_round_trip_preserves_decimal_precision_and_special_characters(
    spark, tmp_path
):
    schema = build_struct(id=LONG, name=TEXT, amount=MONEY)
    rows = [
        (1, 'a "b"\n😀 ', Decimal("123456789012345678.91")),
        (2, None, Decimal("-0.10")),
    ]
    topic = FolderTopic(str(tmp_path))
    topic.publish(spark.createDataFrame(rows, schema), 0)
    assert values(topic.read(spark, schema)) == rows
    assert {"id": 2, "amount": -0.1} in read_json_records(tmp_path)


def test_open_topic_infers_topic_type_from_location():
    assert open_topic("/out/pages/") == FolderTopic("/out/pages")
    assert open_topic("/in/actions.parquet#cart") == StoredTopic(
        "/in/actions.parquet", "cart"
    )
    assert open_topic(
        "kafka://a:9092,b:9092/logs?startingOffsets=earliest"
    ) == KafkaTopic("a:9092,b:9092", "logs", {"startingOffsets": "earliest"})


def test_missing_stored_topic_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_topic(f"{tmp_path}/typo.parquet").stream_messages(spark)


def test_kafka_topic_reads_committed_records_from_latest_offset(spark):
    options = KafkaTopic("broker:9092", "logs").read_options(limit=10)
    assert options["kafka.isolation.level"] == "read_committed"
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "10",
    )

    kafka_df = spark.createDataFrame(
        [
            (p, o, datetime(2024, 1, 1), f"é{p}{o}".encode())
            for o in (0, 1)
            for p in (0, 1)
        ],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    envelopes = values(KafkaTopic.envelopes(kafka_df), "seq", "message")
    assert [text for _, text in envelopes] == ["é00", "é10", "é01", "é11"]
    assert len({seq for seq, _ in envelopes}) == 4


def test_text_dimension_is_read_by_column_name_and_cast_to_schema(spark):
    database = jdbc.get_default_database(spark)
    long_name = "𠀀😀é " * 20_000
    rows = [
        ("", long_name, "1"),
        ("12345678901234567.89", "", "2"),
        ("3.00", "hidden", "900"),
    ]
    source_df = spark.createDataFrame(rows, "PRICE string, SKU_NAME string, ID string")
    database.append(source_df, "SKUS", createTableColumnTypes="ID VARCHAR(20)")
    schema = build_struct(id=LONG, sku_name=TEXT, price=MONEY)
    result_df = jdbc.read_text_dimension(
        spark, database, "SKUS", schema, condition="ID <> '900'"
    )
    assert values(result_df) == [
        (1, long_name, None),
        (2, "", Decimal("12345678901234567.89")),
    ]


def test_database_append_matches_by_name_drops_helper_columns_and_is_idempotent(spark):
    database = jdbc.get_default_database(spark)
    database.create_table(
        spark, "stats", "amount DECIMAL(20,2), id BIGINT, stt VARCHAR(19)"
    )
    table = jdbc.DatabaseTable(database, "stats", key=["stt", "id"])
    rows = [
        (NOON, None, Decimal("0.01")),
        (NOON, 2, Decimal("2.50")),
        (EVENING, 2, None),
    ]
    for batch in (rows[:2], rows):
        stats_df = spark.createDataFrame(
            batch, build_struct(stt=TEXT, id=LONG, amount=MONEY)
        )
        table.append(
            stats_df.select("*", helper(F.raise_error("never computed"), "ids"))
        )
    assert values(table.read(spark), "stt", "id", "amount") == rows


def test_database_upsert_updates_only_matching_keys_and_is_atomic(spark):
    database = jdbc.get_default_database(spark)
    database.create_table(
        spark, "stats", "stt VARCHAR(19), id BIGINT, ct BIGINT NOT NULL"
    )
    table = jdbc.DatabaseTable(database, "stats", key=["stt", "id"])
    schema = build_struct(stt=TEXT, id=LONG, ct=LONG)
    table.upsert(spark.createDataFrame([(NOON, 1, 1), (NOON, 2, 1)], schema))
    table.upsert(spark.createDataFrame([(NOON, 1, 5), (EVENING, 1, 1)], schema))
    with pytest.raises(Exception, match="NULL"):
        table.upsert(spark.createDataFrame([(NOON, 2, None)], schema))
    assert values(table.read(spark)) == [(NOON, 1, 5), (NOON, 2, 1), (EVENING, 1, 1)]


def test_database_append_recovers_when_committed_task_is_retried(spark, monkeypatch):
    database = jdbc.get_default_database(spark)
    database.create_table(
        spark, "stats", "id BIGINT, stt VARCHAR(19), PRIMARY KEY (stt, id)"
    )
    df = spark.range(20).withColumn("stt", F.lit(NOON))

    def append_with_duplicates(_, missing_df, table_name):
        monkeypatch.undo()
        database.append(df.where("id < 5"), table_name)
        database.append(df, table_name)

    monkeypatch.setattr(jdbc.Database, "append", append_with_duplicates)
    table = jdbc.DatabaseTable(database, "stats", key=["stt", "id"])
    table.append(df)
    assert values(table.read(spark), "id") == list(range(20))
