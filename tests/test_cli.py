"""Test the command-line interface."""

import pytest

from tests.support import assert_matches_sql, values
from tillhouse import schemas
from tillhouse.cli import build_parser, main
from tillhouse.plans import replays_sql
from tillhouse.sources import jdbc

PROVINCE_TABLE_DDL = """
    stt VARCHAR(19), edt VARCHAR(19), ts BIGINT, order_amount DECIMAL(31,2), order_count BIGINT,
    province_id BIGINT, province_name CLOB, area_code CLOB, iso_code CLOB, iso_3166_2 CLOB"""


def test_job_group_reads_named_inputs_and_writes_to_database(
    spark, small_dir, tmp_path
):
    database = jdbc.get_default_database(spark)
    database.create_table(spark, "province_stats", PROVINCE_TABLE_DDL)
    tables = ("ods_db", "table_process", "base_dim")
    input_args = [f"--input={name}={small_dir}/{name}.parquet" for name in tables]
    path_args = [f"--output={tmp_path}/out", f"--checkpoint={tmp_path}/state"]
    options = ["--mode=final", "--disorder=30 days", "--as-of=2024-03-01"]
    main(
        [
            "run",
            "trade",
            *input_args,
            *path_args,
            *options,
            f"--database={database.url}",
        ]
    )
    result_df = database.read(spark, "province_stats").to(schemas.PROVINCE_STATS)
    assert_matches_sql(result_df, replays_sql.PROVINCE_STATS_FROM_RAW, small_dir)


def test_report_parameters_are_exposed_as_options(spark, small_dir, tmp_path):
    main(
        [
            "report",
            "top_session_paths",
            small_dir,
            "--places=3",
            f"--save={tmp_path}/paths",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/paths"), "place") == [1, 2, 3]


def test_load_processes_only_requested_days(spark, small_dir, tmp_path, capsys):
    day_args = ["--days", "2024-02-17", "2024-02-18"]
    main(["load", "load_arrival_days", small_dir, f"--output={tmp_path}", *day_args])
    stdout = capsys.readouterr().out
    assert "2024-02-18" in stdout and "2024-02-19" not in stdout


@pytest.mark.parametrize("wrong", [["no_such_job"], ["bounces", "--input=nameless"]])
def test_rejects_invalid_arguments_before_spark_starts(wrong):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", *wrong, "--output=a", "--checkpoint=b"])
