"""Change data capture (CDC) feed: validation, typed payloads and order-dependent deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import documents
from tillhouse.operators.logs import OK
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.files import materialize


def is_insert() -> Column:
    """Return whether a change is an insert, including bootstrap inserts."""
    return F.col("type").contains("insert")


def is_upsert() -> Column:
    """Return whether a change is an insert or an update."""
    return is_insert() | (F.col("type") == "update")


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return F.col("type") == "delete"


def _is_complete() -> Column:
    has_metadata = F.concat("database", "source_table", "type").isNotNull()
    return has_metadata & documents.is_present(F.col("data"))


def _has_data() -> Column:
    return (F.size(documents.get_object_entries(F.col("data"))) > 0).eqNullSafe(True)


def _parse_envelope(messages: DataFrame) -> DataFrame:
    envelope_schema = (
        "struct<database: string, table: string, type: string, data: variant>"
    )
    return (
        documents.with_parsed_json(messages)
        .select("*", F.inline(F.array(F.try_variant_get("doc", "$", envelope_schema))))
        .withColumnRenamed("table", "source_table")
        .withColumn("operate_type", F.replace("type", F.lit("bootstrap-")))
    )


def validate_changes(messages: DataFrame) -> DataFrame:
    """Add `doc`, its `source_table`, `type`, `operate_type` and `data`, and a `verdict`.

    Only inserts and updates with a database, a table and a non-empty payload are 'ok'.
    """
    verdict = (
        F.when(F.col("doc").isNull(), "malformed")
        .when(~_is_complete(), "incomplete")
        .when(~is_upsert(), "other_type")
        .when(~_has_data(), "empty_data")
        .otherwise(OK)
    )
    return _parse_envelope(messages).withColumn("verdict", verdict)


def get_well_formed_changes(messages: DataFrame, *tables: str) -> DataFrame:
    """Return well-formed changes of any type, restricted to the source `tables` if given."""
    if not tables:
        return _parse_envelope(messages).where(_is_complete() & _has_data())
    prefiltered = _parse_envelope(messages.where(documents.may_contain_names(*tables)))
    return prefiltered.where(
        F.col("source_table").isin(*tables) & _is_complete() & _has_data()
    )


def payload(schema: StructType, *field_names: str) -> list[Column]:
    """Extract the given fields of `schema` (all by default) from `data` as typed columns."""
    return [
        documents.get_typed_value(
            F.col("data"), f"$.{name}", schema[name].dataType
        ).alias(name)
        for name in field_names or schema.names
    ]


def count_messages(messages: DataFrame, *keys: str | Column) -> DataFrame:
    """Count messages per key, along with the minimum and maximum sequence number."""
    return messages.groupBy(*keys).agg(
        F.count("*").alias("message_ct"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def get_latest_by_id(df: DataFrame) -> DataFrame:
    """Return the row with the highest `seq` for each `id`, with `seq` renamed to `last_seq`."""
    value_cols = [name for name in df.columns if name not in ("id", "seq")]
    return (
        df.groupBy("id")
        .agg(
            F.max_by(F.struct(*value_cols), "seq").alias("row"),
            F.max("seq").alias("last_seq"),
        )
        .select("id", "row.*", "last_seq")
    )


def collapse_unchanged_values(
    df: DataFrame, timeline: Timeline, value_col: str
) -> DataFrame:
    """Keep only the rows where `value_col` changes within a key, using null-safe comparison.

    Adds `next`, a struct holding the key's next change.
    """
    order_cols = list(timeline.order)
    with_previous = timeline.earlier(
        materialize(df), before=(F.max, F.struct(*order_cols, value_col))
    )
    is_changed = F.col("before").isNull() | ~F.col("before")[value_col].eqNullSafe(
        F.col(value_col)
    )
    changed_rows = materialize(with_previous.where(is_changed).drop("before"))
    attribute_cols = [
        name for name in df.columns if name not in (*timeline.keys, *order_cols)
    ]
    return timeline.later(
        changed_rows, next=(F.min, F.struct(*order_cols, *attribute_cols))
    )
