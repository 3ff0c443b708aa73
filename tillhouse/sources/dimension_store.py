"""Dimension tables defined by routing rules and updated from the CDC feed."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse import schemas
from tillhouse.functions import documents
from tillhouse.operators.changes import get_latest_by_id
from tillhouse.operators.dimensions import DIMENSION_NAMES, Dimensions
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.tables import KeyedTable

DEFAULT_KEY = "id"
_KEY, _SEQ = "_key", "_seq"
# Each cell stores the sequence number of the change that wrote it, so changes can arrive out of order.
_CELL_SCHEMA = schemas.build_struct(seq=schemas.LONG, text=schemas.TEXT)


@dataclass(frozen=True)
class TableDefinition:
    """A table's name, columns and primary key, fixed by the routing rule of its first change."""

    name: str
    columns: list[str]
    key: list[str]

    def stored_names(self) -> dict[str, str]:
        """Map column names to Parquet column names, since rules may use names Spark cannot store."""
        return {
            name: name if re.fullmatch("[a-z][a-z0-9_]*", name) else f"_column_{index}"
            for index, name in enumerate(self.columns)
        }

    def key_values(self) -> Column:
        """Return a change's primary key values as an array, in key column order."""
        return F.array(*[_get_column_text(name) for name in self.key])


def _get_column_text(name: str) -> Column:
    return F.coalesce(
        documents.to_plain_text(F.try_element_at("data", F.lit(name))), F.lit("")
    )


def _is_sink_column(name: Column) -> Column:
    return F.find_in_set(name, F.col("sink_columns")) > 0


def _parse_payload(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumn(
        "data",
        documents.evaluate_once(documents.get_object_entries(F.parse_json("payload"))),
    )


@dataclass(frozen=True)
class DimensionStore:
    """A directory with one table of string values per dimension. Rows are never deleted."""

    path: str

    def definitions(self, spark: SparkSession) -> dict[str, TableDefinition]:
        """Return the definitions of all existing tables, keyed by table name."""
        json_texts = [
            files.read_text_file(spark, f"{self.path}/{table_dir}/_definition.json")
            for table_dir in files.children(spark, self.path)
        ]
        definitions = [
            TableDefinition(**json.loads(json_text))
            for json_text in json_texts
            if json_text
        ]
        return {definition.name: definition for definition in definitions}

    def table(self, definition: TableDefinition) -> KeyedTable:
        """Return the keyed table that stores a dimension."""
        columns = dict.fromkeys(definition.stored_names().values(), _CELL_SCHEMA)
        schema = schemas.build_struct(
            **{_KEY: ArrayType(schemas.TEXT), _SEQ: schemas.LONG}, **columns
        )
        return KeyedTable(self._folder(definition.name), schema, [_KEY], newest_by=None)

    def apply(self, changes_df: DataFrame, batch_id: files.BatchId) -> DataFrame:
        """Upsert a batch of routed dimension changes and return those with a missing key value."""
        definitions = self._define(changes_df)
        key = F.lit(None).cast("array<string>")
        for definition in definitions:
            is_target_table = F.col("sink_table") == definition.name
            key = F.when(is_target_table, definition.key_values()).otherwise(key)
        keyed_df = _parse_payload(changes_df).withColumn(_KEY, key)
        is_key_missing = F.array_contains(_KEY, "")
        valid_df = keyed_df.where(~is_key_missing)
        upserts = [
            partial(self._upsert, definition, valid_df, batch_id)
            for definition in definitions
        ]
        run_concurrently(changes_df.sparkSession, *upserts)
        return keyed_df.where(is_key_missing).select(changes_df.columns)

    def writes(self, changes_df: DataFrame) -> DataFrame:
        """Add `cells`, the column-to-value map each routed change writes, and the target row `id`.

        The id is null if it is not numeric or a key value is missing. No rows are persisted.
        """
        cells = F.lit(None).cast("map<string, string>")
        for definition in self._define(changes_df):
            values = F.array(*map(_get_column_text, definition.columns))
            row_map = F.map_from_arrays(F.lit(definition.columns), values)
            sink_cells = F.map_filter(row_map, lambda name, _: _is_sink_column(name))
            is_target_table = F.col("sink_table") == definition.name
            has_key = ~F.array_contains(definition.key_values(), "")
            cells = F.when(is_target_table & has_key, sink_cells).otherwise(cells)
        row_id = F.when(
            F.isnotnull("cells"), _get_column_text(DEFAULT_KEY).try_cast("long")
        ).alias("id")
        writes_df = _parse_payload(changes_df).withColumn("cells", cells)
        return writes_df.select(*changes_df.columns, "cells", row_id)

    def cells(self, spark: SparkSession) -> DataFrame:
        """Unpivot the non-null cells of all tables to `sink_table`, `row_key`, `column_name`, `cell`."""
        schema = "sink_table string, row_key string, column_name string, cell string"
        cells_df = spark.createDataFrame([], schema).limit(0)
        for definition in self.definitions(spark).values():
            stored_names = definition.stored_names()
            row_map = F.map_from_arrays(
                F.lit(list(stored_names)), F.array(*stored_names.values())["text"]
            )
            stored_df = self.table(definition).read(spark)
            cells_df = cells_df.union(
                stored_df.select(
                    F.lit(definition.name), F.array_join(_KEY, ","), F.explode(row_map)
                )
            )
        return cells_df.where(F.col("cell").isNotNull())

    def overlay(
        self,
        spark: SparkSession,
        initial: Dimensions,
        required_ids: Mapping[str, DataFrame] | None = None,
    ) -> Dimensions:
        """Return the initial dimensions with rows from the `dim_` tables upserted by id.

        If `required_ids` has an entry for a dimension, only the versions of those ids are merged.
        """
        definitions = self.definitions(spark)
        updated_dimensions = {}
        for name in DIMENSION_NAMES:
            if definition := definitions.get(f"dim_{name}"):
                initial_df = getattr(initial, name)
                changed_df = self._typed(
                    definition, initial_df, (required_ids or {}).get(name)
                )
                unchanged_df = initial_df.join(changed_df, "id", "left_anti")
                updated_dimensions[name] = unchanged_df.unionByName(
                    get_latest_by_id(changed_df).drop("last_seq")
                )
        return replace(initial, **updated_dimensions)

    def _folder(self, name: str) -> str:
        return f"{self.path}/{files.escape_path_segment(name)}"

    def _define(self, changes_df: DataFrame) -> list[TableDefinition]:
        """Return the definitions of a batch's tables (at most one per rule), creating new ones."""
        spark = changes_df.sparkSession
        rule = F.struct("sink_columns", F.coalesce("sink_pk", F.lit(DEFAULT_KEY)))
        first_rules = (
            changes_df.groupBy("sink_table").agg(F.min_by(rule, "seq")).collect()
        )
        for name, (columns, key) in first_rules:
            definition = TableDefinition(
                name, list(dict.fromkeys(columns.split(","))), key.split(",")
            )
            json_text = json.dumps(asdict(definition))
            files.write_text_if_absent(
                spark, f"{self._folder(name)}/_definition.json", json_text
            )
        definitions = self.definitions(spark)
        return [definitions[name] for name, _ in first_rules]

    def _upsert(
        self,
        definition: TableDefinition,
        changes_df: DataFrame,
        batch_id: files.BatchId,
    ) -> None:
        def get_latest_cell(name: str) -> Column:
            cell = F.struct("seq", _get_column_text(name).alias("text"))
            return F.max(F.when(_is_sink_column(F.lit(name)), cell))

        cells = [
            get_latest_cell(name).alias(stored_name)
            for name, stored_name in definition.stored_names().items()
        ]
        table_changes_df = changes_df.where(F.col("sink_table") == definition.name)
        updates_df = table_changes_df.groupBy(_KEY).agg(
            F.max("seq").alias(_SEQ), *cells
        )
        self.table(definition).upsert(updates_df, batch_id)

    def _typed(
        self,
        definition: TableDefinition,
        reference_df: DataFrame,
        ids_df: DataFrame | None,
    ) -> DataFrame:
        def filter_by_ids(df: DataFrame) -> DataFrame:
            if ids_df is None or DEFAULT_KEY not in definition.key:
                return df
            row_id = df[_KEY][definition.key.index(DEFAULT_KEY)].try_cast("long")
            return df.join(
                ids_df.toDF("_wanted"), row_id == F.col("_wanted"), "left_semi"
            )

        stored_names = definition.stored_names()
        columns = [
            (F.col(column.name)["text"] if column.name in stored_names else F.lit(None))
            .try_cast(column.dataType)
            .alias(column.name)
            for column in reference_df.schema
        ]
        stored_df = self.table(definition).read(
            reference_df.sparkSession, filter_by_ids
        )
        return stored_df.select(*columns, F.col(_SEQ).alias("seq")).dropna(subset="id")
