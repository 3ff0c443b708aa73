"""JDBC access to relational databases: text-typed dimension tables and summary tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.tables import drop_helper_columns

JDBC_URL_KEY = "spark.tillhouse.jdbcUrl"
JDBC_BATCH_SIZE = "1024"
MAX_WRITE_ATTEMPTS = 3
MAX_IN_LIST_IDS = 1_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, extra properties and the maximum concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, table: str, **partitioning: object
    ) -> DataFrame:
        """Read a table or aliased subquery, lowercasing its column names."""
        properties = {"fetchsize": JDBC_BATCH_SIZE, **self.properties}
        df = spark.read.jdbc(self.url, table, properties=properties, **partitioning)
        return df.toDF(*[name.lower() for name in df.columns])

    def bounds(self, spark: SparkSession, table: str, column: str) -> tuple:
        """Return a column's minimum and maximum, pushing the aggregation down to the database."""
        query = (
            f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) bounds"
        )
        return tuple(self.read(spark, query).first())

    def append(self, df: DataFrame, table: str, **options: str) -> None:
        """Insert rows by column name, creating the table if it does not exist."""
        default_options = {
            "batchsize": JDBC_BATCH_SIZE,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(
            self.url, table, "append", {**default_options, **self.properties, **options}
        )

    def create_table(self, spark: SparkSession, table: str, definition: str) -> None:
        """Create a table from SQL column and constraint definitions if it does not exist."""
        try:
            self.read(spark, table)
        except (AnalysisException, Py4JJavaError):
            self.execute(spark, f"CREATE TABLE {table} ({definition})")

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name the way Spark does when it creates a table."""
        return self._dialect(spark).quoteIdentifier(column)

    def text_type(self, spark: SparkSession) -> str:
        """Return the database's SQL type for unbounded text."""
        string_type = getattr(
            spark._jvm, "org.apache.spark.sql.types.DataTypes"
        ).StringType
        jdbc_type = self._dialect(spark).getJDBCType(string_type)
        return (
            jdbc_type.get().databaseTypeDefinition()
            if jdbc_type.isDefined()
            else "TEXT"
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Py4JJavaError:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )


def _write_with_retries(write: Callable[[], None]) -> None:
    """Retry a failed write, e.g. when a task reruns after committing and hits duplicate keys."""
    for attempts_left in reversed(range(MAX_WRITE_ATTEMPTS)):
        try:
            write()
            return
        except Py4JJavaError:
            if not attempts_left:
                raise


def get_default_database(spark: SparkSession) -> Database:
    """Return the session's configured database; local mode falls back to a new in-memory Derby."""
    if url := spark.conf.get(JDBC_URL_KEY, None):
        return Database(url)
    if not files.runs_on_one_machine(spark):
        raise ValueError(
            f"Set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def read_text_dimension(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    condition: str | None = None,
    partition_expr: str = "CAST(ID AS DECIMAL(19))",
) -> DataFrame:
    """Read text columns by name and cast them to `schema`; '' becomes null in numeric columns.

    `condition` and `partition_expr` are SQL evaluated by the database. The first filters the rows;
    the second is a numeric expression used to range-partition the read across tasks.
    """
    where_clause = f" WHERE {condition}" if condition else ""
    subquery = f"(SELECT t.*, {partition_expr} AS split_key FROM {table} t{where_clause}) picked"
    lower_bound, upper_bound = (
        int(bound or 0) for bound in database.bounds(spark, subquery, "split_key")
    )
    raw_df = database.read(
        spark,
        subquery,
        column="split_key",
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=database.connections,
    )
    return raw_df.select(
        *[
            F.col(column.name).try_cast(column.dataType).alias(column.name)
            for column in schema
        ]
    )


def build_id_predicate(ids_df: DataFrame) -> str | None:
    """Build an IN predicate on a text dimension's key, or return None if there are too many ids."""
    id_literals = [f"'{row.id:d}'" for row in ids_df.dropna().take(MAX_IN_LIST_IDS + 1)]
    if len(id_literals) > MAX_IN_LIST_IDS:
        return None
    return f"ID IN ({', '.join(id_literals)})" if id_literals else "1 = 0"


@dataclass(frozen=True)
class TextDimension:
    """A table of text columns with primary key `id`. A cell is null only if never written."""

    database: Database
    name: str

    def read(
        self, spark: SparkSession, schema: StructType, ids_df: DataFrame | None
    ) -> DataFrame:
        """Read rows cast to `schema`, pushing down a primary key filter if `ids_df` is small."""
        condition = None if ids_df is None else build_id_predicate(ids_df)
        return read_text_dimension(spark, self.database, self.name, schema, condition)

    def add_missing(self, df: DataFrame) -> None:
        """Create the table if needed and insert rows with new ids, storing nulls as ''."""
        spark = df.sparkSession
        text_df = df.dropna(subset="id").select(
            [df[c].cast("string") for c in df.columns]
        )

        def insert() -> None:
            self._create(spark, self.name, df.columns)
            existing_ids_df = self.read(spark, text_df.select("id").schema, None)
            self.database.append(
                text_df.fillna("").join(existing_ids_df, "id", "left_anti"), self.name
            )

        _write_with_retries(insert)

    def upsert(self, writes_df: DataFrame) -> None:
        """Upsert `cells`, maps from column name to text, by `id` in `seq` order.

        Other cells keep their values. Tasks write to a temporary staging table, which is merged
        into the target in a single transaction, so the call is idempotent.
        """
        spark, table = writes_df.sparkSession, self.name
        columns = [
            name for name in self.database.read(spark, table).columns if name != "id"
        ]

        def get_latest_value(name: str) -> Column:
            value = F.try_element_at("cells", F.lit(name))
            return F.max_by(value, F.when(value.isNotNull(), F.col("seq"))).alias(name)

        grouped_by_id = writes_df.groupBy(F.col("id").cast("string").alias("id"))
        latest_df = grouped_by_id.agg(*map(get_latest_value, columns))

        def stage_and_merge() -> None:
            staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
            column_list = ", ".join(latest_df.columns)
            match_clause = f"FROM {staging_table} WHERE {staging_table}.id = {table}.id"
            update_statements = [
                f"UPDATE {table} SET {name} = (SELECT {name} {match_clause}) "
                f"WHERE id IN (SELECT id FROM {staging_table} WHERE {name} IS NOT NULL)"
                for name in columns
            ]
            insert_statement = (
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.id = s.id)"
            )
            self._create(spark, staging_table, latest_df.columns)
            try:
                self.database.append(latest_df, staging_table)
                self.database.execute(spark, *update_statements, insert_statement)
            finally:
                self.database.execute(spark, f"DROP TABLE {staging_table}")

        _write_with_retries(stage_and_merge)

    def _create(self, spark: SparkSession, table: str, columns: Sequence[str]) -> None:
        column_defs = [
            f"{name} {self.database.text_type(spark)}"
            for name in columns
            if name != "id"
        ]
        self.database.create_table(
            spark, table, ", ".join(["id VARCHAR(20) PRIMARY KEY", *column_defs])
        )


@dataclass(frozen=True)
class DatabaseTable:
    """An existing summary table whose primary key, `key`, includes the window start `stt`."""

    database: Database
    name: str
    key: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel, partitioned by time range."""
        return self._windows(spark, *self.database.bounds(spark, self.name, "stt"))

    def append(self, df: DataFrame, batch_id: files.BatchId | None = None) -> None:
        """Insert rows with new keys, matching columns by name and dropping helper columns.

        Replaying a batch is therefore a no-op, regardless of its id. A task that reruns after
        committing violates the primary key; the next attempt then inserts the remaining rows.
        """
        _write_with_retries(
            lambda: self.database.append(
                self._missing(drop_helper_columns(df)), self.name
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by primary key. Key columns must not contain nulls.

        Tasks write to a temporary staging table, which is merged into the target in a single
        transaction. Other rows are unaffected, and readers never see rows missing mid-update.
        """
        spark = df.sparkSession
        staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        max_lengths = df.agg(
            *[F.max(F.octet_length(name)) for name in string_columns]
        ).first()
        column_types = [
            f"{name} VARCHAR({length or 1})"
            for name, length in zip(string_columns, max_lengths)
        ]
        self.database.append(
            df.limit(0), staging_table, createTableColumnTypes=", ".join(column_types)
        )
        staging_columns = {
            name: f"s.{self.database.quoted(spark, name)}" for name in df.columns
        }
        join_condition = " AND ".join(
            f"{staging_columns[name]} = {self.name}.{name}" for name in self.key
        )
        try:
            self.database.append(df, staging_table)
            self.database.execute(
                spark,
                f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})",
                # Deduplicate, since a retried task may have staged its rows twice.
                f"INSERT INTO {self.name} ({', '.join(staging_columns)}) "
                f"SELECT DISTINCT {', '.join(staging_columns.values())} FROM {staging_table} s",
            )
        finally:
            self.database.execute(spark, f"DROP TABLE {staging_table}")

    def _windows(
        self, spark: SparkSession, min_stt: str | None, max_stt: str | None
    ) -> DataFrame:
        if min_stt is None:
            return self.database.read(spark, self.name).limit(0)
        start = datetime.fromisoformat(min_stt)
        span = datetime.fromisoformat(max_stt) - start + timedelta(seconds=1)
        num_partitions = self.database.connections
        boundaries = [
            (start + span * i / num_partitions).isoformat(" ", "seconds")
            for i in range(num_partitions + 1)
        ]
        predicates = [
            f"stt >= '{low}' AND stt < '{high}'" for low, high in pairwise(boundaries)
        ]
        return self.database.read(spark, self.name, predicates=predicates)

    def _missing(self, df: DataFrame) -> DataFrame:
        existing_df = self._windows(
            df.sparkSession, *df.agg(F.min("stt"), F.max("stt")).first()
        )
        existing_keys_df = existing_df.select(F.struct(*self.key).alias("_stored"))
        return df.join(
            existing_keys_df, F.struct(*self.key) == F.col("_stored"), "left_anti"
        )
