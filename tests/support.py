"""Helpers to build test inputs and compare Spark results with DuckDB's."""

import json
import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.session import build_session
from tillhouse.sources import stored


def create_local_session():
    """Create a local SparkSession with logging disabled."""
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    spark = build_session("tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def write_rows(path, schema, rows):
    """Write a list of dicts to a single Parquet file using the given Spark schema."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_history(data_dir, **tables):
    """Write all history tables to `data_dir` and return its path; omitted tables are empty."""
    for name, schema in stored.SCHEMAS.items():
        write_rows(stored.get_table_path(data_dir, name), schema, tables.get(name, []))
    return str(data_dir)


def view(seq, ts, mid="phone", after=None, page_id="home", item=None):
    """Build a page view event. `after` is the previous page ID; omit it for a session entry."""
    page = {"page_id": page_id, "last_page_id": after, "item": item, "during_time": 10}
    return {"seq": seq, "ts": ts, "common": {"mid": mid}, "page": page}


def make_message(seq, payload, received_at=datetime(2024, 2, 20, tzinfo=UTC)):
    """Build a raw message, serializing the payload as JSON unless it is a string or None."""
    text = payload if isinstance(payload, str | None) else json.dumps(payload)
    return {"seq": seq, "received_at": received_at, "message": text}


def make_cdc_message(seq, table, kind="insert", **data):
    """Build a raw change data capture (CDC) message."""
    return make_message(
        seq, {"database": "shop", "table": table, "type": kind, "data": data}
    )


def make_routing_rule(
    seq,
    table,
    sink_type,
    sink_table,
    sink_columns,
    sink_pk=None,
    on="insert",
    op="insert",
):
    """Build a row of the routing rules' change feed."""
    fields = (seq, op, table, on, sink_type, sink_table, sink_columns, sink_pk)
    return dict(zip(stored.SCHEMAS["table_process"].names, fields))


def values(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, or scalars if one is given."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_json_records(topic_dir):
    """Read the JSON records of a directory-backed topic without Spark."""
    part_files = Path(topic_dir).glob("batch-*/part-*")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in stored.SCHEMAS:
            path = stored.get_table_path(data_dir, name)
            if os.path.exists(path):
                pattern = f"{path}/**/*.parquet" if os.path.isdir(path) else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def _strip_time_zones(table):
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_tables_equal(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _strip_time_zones(actual), _strip_time_zones(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_values, expected_values = (
        Counter(_to_tuples(table.drop_columns(float_columns)))
        for table in (actual, expected)
    )
    extra = actual_values - expected_values
    missing = expected_values - actual_values
    assert not (extra or missing), (
        f"{extra.total()} surplus rows such as {sorted(extra, key=repr)[:2]}, "
        f"{missing.total()} missing rows such as {sorted(missing, key=repr)[:2]}"
    )
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null() == expected_values.is_null(), name
        np.testing.assert_allclose(
            actual_values.drop_null(),
            expected_values.drop_null(),
            rtol=1e-9,
            err_msg=name,
        )


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame matches the result of a DuckDB query."""
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))
