"""Tests that incremental input, restarts and batch retries do not change job results."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, values
from tillhouse.plans import layers_sql, replays, replays_sql
from tillhouse.session import configured
from tillhouse.streaming import layout, warehouse
from tillhouse.streaming.jobs import monitors, revenue
from tillhouse.streaming.runtime import Flow, Mode

NUM_INPUT_PARTS = 3
TABLES = {layout.RULES, layout.DICTIONARY, "user_info", "sku_info", "base_dim"}


def payment_summary(spark, data_dir):
    storage = replays.replay(spark, data_dir, revenue.payment_summary)
    return revenue.get_payment_summary_table(storage).read(spark)


RECOVERY_SQL = {
    replays.log_archive: replays_sql.ARCHIVE_TOTALS,
    replays.topic_relay: replays_sql.RELAY_TOTALS,
    replays.log_split: replays_sql.SPLIT_LOGS,
    replays.dimension_upsert: replays_sql.DIMENSION_CELLS,
    replays.daily_visitors: layers_sql.DAILY_VISITORS,
    replays.bounces: layers_sql.BOUNCES,
    replays.order_wide: layers_sql.ORDER_WIDE,
    replays.payment_wide: layers_sql.PAYMENT_WIDE,
    replays.product_keywords: layers_sql.PRODUCT_KEYWORD_STATS,
    replays.dimension_layers: replays_sql.ARRIVED_LINES,
    replays.whole_warehouse: replays_sql.CONTROL_TOTALS,
    replays.order_mirror: replays_sql.ORDER_MIRROR,
    replays.line_enrichment: replays_sql.ENRICHED_LINES,
    replays.late_data: replays_sql.LATENESS,
    replays.unique_views: replays_sql.UNIQUE_VIEWS,
    replays.gap_sessions: replays_sql.GAP_SESSIONS,
    replays.trending_skus: replays_sql.TRENDING_SKUS,
    replays.brand_revenue: replays_sql.BRAND_REVENUE,
    replays.unpaid_orders: replays_sql.UNPAID_ORDERS,
    replays.shop_days: replays_sql.SHOP_DAYS,
    payment_summary: replays_sql.PAYMENT_SUMMARY,
}


def fail_before_commit(job):
    """Return a copy of the job that fails after writing its next batch but before committing it."""

    def inject_failure(flow):
        def write_then_fail(batch_df, batch_id):
            flow.write(batch_df, batch_id)
            raise InterruptedError("crash staged by the test")

        return replace(flow, write=write_then_fail) if isinstance(flow, Flow) else flow

    return replace(
        job, flows=lambda run: [inject_failure(flow) for flow in job.flows(run)]
    )


@pytest.fixture
def interrupted_replays(spark, tmp_path, monkeypatch):
    """Patch replays to ingest input in parts, with a restart after each and an injected crash."""

    def write_input_part(sources, landing_paths, part_index):
        for name, landing_path in landing_paths.items():
            table = pq.read_table(sources[name].partition("#")[0])
            part_size = table.num_rows // NUM_INPUT_PARTS + 1
            landing_dir = Path(landing_path.partition("#")[0])
            landing_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.slice(part_index * part_size, part_size),
                landing_dir / f"{part_index}.parquet",
            )

    def replay_with_interruptions(spark, data_dir, *jobs, **layout_overrides):
        source_storage = replace(
            replays.build_history_layout(spark, data_dir, jobs), **layout_overrides
        )
        landing_paths = {
            name: f"{tmp_path}/{name}.parquet" + "".join(source.partition("#")[1:])
            for name, source in source_storage.inputs.items()
            if name not in TABLES
        }
        storage = replace(
            source_storage, inputs={**source_storage.inputs, **landing_paths}
        )
        drain_settings = replace(replays.REPLAY_SETTINGS, mode=Mode.DRAIN)
        write_input_part(source_storage.inputs, landing_paths, 0)
        warehouse.run_jobs(spark, jobs, storage, drain_settings)
        for part_index, settings in ((1, drain_settings), (2, replays.REPLAY_SETTINGS)):
            write_input_part(source_storage.inputs, landing_paths, part_index)
            try:
                warehouse.run_jobs(
                    spark, [fail_before_commit(job) for job in jobs], storage, settings
                )
            except StreamingQueryException as error:
                assert "crash staged by the test" in str(error)
        warehouse.run_jobs(spark, jobs, storage, replays.REPLAY_SETTINGS)
        return storage

    monkeypatch.setattr(replays, "replay", replay_with_interruptions)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.usefixtures("interrupted_replays")
@pytest.mark.parametrize("plan", RECOVERY_SQL, ids=lambda plan: plan.__name__)
def test_interrupted_run_matches_reference_sql(spark, awkward_dir, plan):
    assert_matches_sql(plan(spark, awkward_dir), RECOVERY_SQL[plan], awkward_dir)


def test_hot_sku_sketch_survives_restarts(spark, awkward_dir, request):
    baseline = values(replays.hot_skus(spark, awkward_dir))
    request.getfixturevalue("interrupted_replays")
    assert values(replays.hot_skus(spark, awkward_dir)) == baseline != []


def test_restart_before_final_no_data_batch_loses_no_rows(spark, awkward_dir):
    with configured(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        storage = replays.replay(spark, awkward_dir, monitors.gap_sessions)
    assert monitors.get_visits_table(storage).read(spark).isEmpty()
    monitors.gap_sessions.run(spark, storage, replays.REPLAY_SETTINGS)
    visits_df = monitors.get_visits_table(storage).read(spark)
    assert_matches_sql(visits_df, replays_sql.GAP_SESSIONS, awkward_dir)


def test_warehouse_rerun_modifies_no_output_files(spark, small_dir):
    def get_output_mtimes():
        paths = Path(storage.output.removeprefix("file:")).rglob("*")
        return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}

    storage = replays.replay(spark, small_dir, *warehouse.WAREHOUSE_JOBS)
    mtimes_before = get_output_mtimes()
    warehouse.run_jobs(
        spark, warehouse.WAREHOUSE_JOBS, storage, replays.REPLAY_SETTINGS
    )
    assert get_output_mtimes() == mtimes_before != {}
