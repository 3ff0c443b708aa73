"""Names and storage locations of the warehouse's topics and tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.dimensions import (
    DIMENSION_NAMES,
    Dimensions,
    get_referenced_ids,
)
from tillhouse.sources import files, stored
from tillhouse.sources.dimension_store import DimensionStore
from tillhouse.sources.jdbc import Database, DatabaseTable, TextDimension
from tillhouse.sources.tables import AppendTable, KeyedTable
from tillhouse.sources.topics import Topic, open_topic

# Topics, by layer: raw (ods), cleaned (dwd), joined or derived (dwm) and aggregated (dws).
COLLECTED_LOG = "collected_log"
RAW_LOG = "ods_log"
RAW_CHANGES = "ods_db"
START_LOG = "dwd_start_log"
PAGE_LOG = "dwd_page_log"
DISPLAY_LOG = "dwd_display_log"
ORDERS = "dwd_order_info"
ORDER_LINES = "dwd_order_detail"
PAYMENTS = "dwd_payment_info"
FAVORS = "dwd_favor_info"
CARTS = "dwd_cart_info"
REFUNDS = "dwd_order_refund_info"
COMMENTS = "dwd_comment_info"
DAILY_VISITORS = "dwm_uv"
BOUNCES = "dwm_user_jump_detail"
ORDER_WIDE = "dwm_order_wide"
PAYMENT_WIDE = "dwm_payment_wide"
PRODUCT_STATS_TOPIC = "dws_product_stats"

# Tables.
RULES = "table_process"
DICTIONARY = "word_dict"
ROUTED_CHANGES = "routed_changes"
DIMENSIONS = "dimensions"
VISITOR_STATS = "visitor_stats"
PRODUCT_STATS = "product_stats"
PROVINCE_STATS = "province_stats"
KEYWORD_STATS = "keyword_stats"

_SUMMARY_TABLE_SPECS = {
    VISITOR_STATS: (schemas.VISITOR_STATS, ["stt", "vc", "ch", "ar", "is_new"]),
    PRODUCT_STATS: (schemas.PRODUCT_STATS, ["stt", "sku_id"]),
    PROVINCE_STATS: (schemas.PROVINCE_STATS, ["stt", "province_id"]),
    KEYWORD_STATS: (schemas.KEYWORD_STATS, ["stt", "keyword", "source"]),
}


@dataclass(frozen=True)
class Layout:
    """Resolves tables under `output` and topics under `output/topics`, unless `inputs` overrides.

    Batch IDs come from the checkpoint and identify batches in the output, so reset both
    directories together or not at all. `database` receives a copy of the summary tables.
    `dimension_database` is an optional external database that stores the six dimensions as text,
    in tables whose names start with `dimension_prefix`. With `compress_topics`, records in
    file-based topics are gzip-compressed.
    """

    output: str
    checkpoint: str
    inputs: Mapping[str, str] = field(default_factory=dict)
    database: Database | None = None
    dimension_database: Database | None = None
    dimension_prefix: str = "dim_"
    compress_topics: bool = False

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return (
            self.inputs.get(name) or f"{self.output}/{files.escape_path_segment(name)}"
        )

    def topic(self, name: str) -> Topic:
        """Open a topic. Routing rules may use any name, so topics are stored apart from tables."""
        default_path = f"{self.output}/topics/{files.escape_path_segment(name)}"
        return open_topic(self.inputs.get(name, default_path), self.compress_topics)

    def stored(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an externally managed table; the result is empty if it was never supplied."""
        if name not in self.inputs:
            files.ensure_directory(spark, self.path(name))
        return stored.read_table(spark, self.path(name), name)

    def quarantine(self, job_name: str) -> AppendTable:
        """Return the table of a job's rejected rows and their rejection reasons."""
        return AppendTable(f"{self.output}/quarantine/{job_name}", schemas.REJECTED)

    def routed_changes(self) -> AppendTable:
        """Return the table of all routed change records, with their rules and payloads."""
        return AppendTable(self.path(ROUTED_CHANGES), schemas.ROUTED_CHANGE)

    def dimension_store(self) -> DimensionStore:
        """Return the store of dimension tables populated from the CDC feed."""
        return DimensionStore(self.path(DIMENSIONS))

    def stored_dimensions(self, spark: SparkSession) -> Dimensions:
        """Read the initial dimension snapshot, without any CDC changes applied."""
        tables = [
            self.stored(spark, name) for name in ("user_info", "sku_info", "base_dim")
        ]
        return Dimensions.of(*tables)

    def dimension_table(self, name: str) -> TextDimension:
        """Return one of the six tables in the dimension database."""
        if not self.dimension_database:
            raise ValueError("This job needs a dimension database")
        return TextDimension(self.dimension_database, self.dimension_prefix + name)

    def dimensions(self, batch_df: DataFrame) -> Dimensions:
        """Load the current dimension rows referenced by a cached batch.

        Use the dimension database if configured; otherwise apply CDC changes to the snapshot.
        """
        spark = batch_df.sparkSession
        referenced_ids = get_referenced_ids(batch_df)
        snapshot = self.stored_dimensions(spark)
        if not self.dimension_database:
            return self.dimension_store().overlay(
                spark, snapshot.cut_to(referenced_ids), referenced_ids
            )
        dimension_dfs = [
            self.dimension_table(name).read(
                spark, getattr(snapshot, name).schema, referenced_ids.get(name)
            )
            for name in DIMENSION_NAMES
        ]
        return Dimensions(*dimension_dfs).cut_to(referenced_ids)

    def summary(self, name: str) -> AppendTable:
        """Return the append-only table of closed windows for one of the four summaries."""
        return AppendTable(f"{self.path(name)}/closed", _SUMMARY_TABLE_SPECS[name][0])

    def product_keywords(self) -> KeyedTable:
        """Return the upserted part of the keyword table; search rows are appended separately."""
        return KeyedTable(
            f"{self.path(KEYWORD_STATS)}/upserted", *_SUMMARY_TABLE_SPECS[KEYWORD_STATS]
        )

    def read_summary(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all rows of one of the four summary tables."""
        summary_df = self.summary(name).read(spark)
        if name == KEYWORD_STATS:
            summary_df = summary_df.unionByName(self.product_keywords().read(spark))
        return summary_df

    def database_table(self, name: str) -> DatabaseTable | None:
        """Return the database copy of a summary table, or None if no database is configured."""
        return self.database and DatabaseTable(
            self.database, name, _SUMMARY_TABLE_SPECS[name][1]
        )
