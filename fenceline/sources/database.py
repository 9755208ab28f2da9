"""JDBC access to readings, ranges and anomalies in a relational database."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import convert_timezone, lit
from pyspark.sql.types import StructField, StructType

from fenceline.functions.columns import ColumnOrName
from fenceline.functions.measures import finite
from fenceline.schemas import LONG, TEXT, schema
from fenceline.sources.tables import conform_to_schema, empty_dataframe
from fenceline.sources.workspace import is_local_mode

JDBC_SETTINGS = "spark.fenceline.jdbc."

READINGS_TABLE = "sensor_data"
RANGES_TABLE = "anomaly_range"
ANOMALIES_TABLE = "anomaly_log"

# Spark maps strings to a large-object type by default, which some databases can neither compare nor index.
_TEXT_TYPE = "VARCHAR(32000)"
_JDBC_BATCH_SIZE = 10_000

# SQLSTATE codes: clean Derby shutdown, unique constraint violation, and object already exists (Derby, PostgreSQL).
_SQLSTATE_DERBY_SHUTDOWN = "08006"
_SQLSTATE_DUPLICATE_KEY = "23505"
_SQLSTATES_ALREADY_EXISTS = ("X0Y32", "42P07")


class DuplicateKeyError(ValueError):
    """Raised when a write violates a unique constraint. The whole transaction is rolled back."""


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a `url`, extra `options` such as `user`, and a limit on parallel `connections`."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create(
        self, table: str, table_schema: StructType, unique: Sequence[Sequence[str]] = ()
    ) -> None:
        """Create the table from `table_schema` and an index for each `unique` key, if they do not already exist."""
        text_columns = ", ".join(
            f"{column.name} {_TEXT_TYPE}"
            for column in table_schema
            if column.dataType == TEXT
        )
        type_options = {"createTableColumnTypes": text_columns} if text_columns else {}
        self._write(table, empty_dataframe(self.spark, table_schema), **type_options)
        for key in unique:
            try:
                self._run_transaction(
                    *self._unique_index(table, [table_schema[name] for name in key])
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in _SQLSTATES_ALREADY_EXISTS:
                    raise

    def version(self, table: str) -> int:
        """Return the highest `as_version` committed by `replace_by_id`, or 0 if there is none."""
        self.create(f"{table}_versions", schema(id=LONG), unique=[["id"]])
        return (
            self._first_value(
                f"SELECT MAX({self._quote('id')}) AS newest FROM {table}_versions"
            )
            or 0
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, converting NaN and infinities to null because not every database supports them.

        Each task commits one transaction. A task that fails just after its commit writes duplicates when retried;
        `read` and `replace_by_id` deduplicate them.
        """
        converters = {"double": finite, "timestamp_ntz": self._to_wire_time}
        converted = rows.withColumns(
            {
                name: converters[dtype](name)
                for name, dtype in rows.dtypes
                if dtype in converters
            }
        )
        self._write(
            table, converted, numPartitions=self.connections, batchsize=_JDBC_BATCH_SIZE
        )

    def read(
        self, table: str, table_schema: StructType, since: datetime | None = None
    ) -> DataFrame:
        """Read balanced id-range partitions and deduplicate by id. `since` is pushed down as a `sent_time` filter."""
        if since is not None:
            table = f"(SELECT * FROM {table} WHERE {self._quote('sent_time')} >= '{since.isoformat(sep=' ')}') recent"
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(_JDBC_BATCH_SIZE),
            **self.options,
        }
        rows = self.spark.read.jdbc(
            self.url, table, predicates=self._stretches(table), properties=properties
        )
        timestamps = {
            name: self._from_wire_time(name)
            for name, dtype in rows.dtypes
            if dtype == "timestamp_ntz"
        }
        return conform_to_schema(
            rows.withColumns(timestamps), table_schema
        ).dropDuplicates(["id"])

    def replace_by_id(
        self, table: str, rows: DataFrame, as_version: int | None = None
    ) -> None:
        """Atomically upsert `rows` by id.

        Executors write to a staging table, which is then merged into the target in one transaction. If two writes
        use the same `as_version`, the second raises `DuplicateKeyError`.
        """
        version_statements = (
            []
            if as_version is None
            else [f"INSERT INTO {table}_versions VALUES ({as_version})"]
        )
        key = self._quote("id")
        columns = [self._quote(name) for name in rows.columns]
        values = [
            f"CAST({column} AS {_TEXT_TYPE})" if dtype == "string" else column
            for column, (_, dtype) in zip(columns, rows.dtypes)
        ]
        with self.scratch_table(rows.schema, default_types=True) as staging:
            self.append(staging, rows)
            self._run_transaction(
                *version_statements,
                f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging})",
                f"INSERT INTO {table} ({', '.join(columns)}) SELECT DISTINCT {', '.join(values)} FROM {staging}",
            )

    @contextmanager
    def scratch_table(
        self, table_schema: StructType, default_types: bool = False
    ) -> Iterator[str]:
        """Create an empty table, yield its name and drop it on exit.

        `default_types` uses Spark's default column types, which Spark requires to write null strings to Derby.
        """
        table = f"scratch_{uuid.uuid4().hex}"
        if default_types:
            self._write(table, empty_dataframe(self.spark, table_schema))
        else:
            self.create(table, table_schema)
        try:
            yield table
        finally:
            self._run_transaction(f"DROP TABLE {table}")

    def _unique_index(self, table: str, key: Sequence[StructField]) -> list[str]:
        # Derby ignores trailing spaces in comparisons, so its index must include the length of each string column.
        padded = [
            column.name
            for column in key
            if column.dataType == TEXT and self.url.startswith("jdbc:derby:")
        ]
        length_ddls = [
            f"{name}_length GENERATED ALWAYS AS (LENGTH({self._quote(name)}))"
            for name in padded
        ]
        columns = [
            *(self._quote(column.name) for column in key),
            *(f"{name}_length" for name in padded),
        ]
        index_ddl = f"{table}_by_{'_'.join(column.name for column in key)} ON {table} ({', '.join(columns)})"
        return [
            *(f"ALTER TABLE {table} ADD COLUMN {ddl}" for ddl in length_ddls),
            f"CREATE UNIQUE INDEX {index_ddl}",
        ]

    def _write(self, table: str, rows: DataFrame, **options: str | int) -> None:
        rows.write.format("jdbc").options(**options).options(
            **self._access(table)
        ).mode("append").save()

    def _run_transaction(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Py4JJavaError as error:
                connection.rollback()
                if error.java_exception.getSQLState() == _SQLSTATE_DUPLICATE_KEY:
                    raise DuplicateKeyError(
                        error.java_exception.getMessage()
                    ) from error
                raise

    def _quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _to_wire_time(self, timestamp: ColumnOrName) -> Column:
        return convert_timezone(lit(self._wire_zone()), lit("UTC"), timestamp)

    def _from_wire_time(self, timestamp: ColumnOrName) -> Column:
        return convert_timezone(lit("UTC"), lit(self._wire_zone()), timestamp)

    def _wire_zone(self) -> str:
        """Return the time zone that JDBC writes convert timestamps to. For most dialects this is the JVM default."""
        java = self.spark.sparkContext._jvm.java
        probe = java.time.LocalDateTime.parse("2000-07-01T00:00")
        is_unchanged = (
            self._dialect()
            .convertTimestampNTZToJavaTimestamp(probe)
            .toLocalDateTime()
            .equals(probe)
        )
        return "UTC" if is_unchanged else java.util.TimeZone.getDefault().getID()

    def _dialect(self) -> JavaObject:
        return self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        )

    def _stretches(self, table: str) -> list[str]:
        """Build up to one partition predicate per connection. Ids may be skewed, so boundaries use row offsets."""
        key = self._quote("id")
        predicates = []
        lower_predicate = "1 = 1"
        partition_rows = math.ceil(
            self._first_value(f"SELECT COUNT(*) AS total FROM {table}")
            / self.connections
        )
        for _ in range(self.connections - 1):
            offset_clause = (
                f"ORDER BY {key} OFFSET {partition_rows} ROWS FETCH FIRST 1 ROW ONLY"
            )
            boundary = self._first_value(
                f"SELECT {key} FROM {table} WHERE {lower_predicate} {offset_clause}"
            )
            if boundary is None:
                break
            predicates.append(f"{lower_predicate} AND {key} < {boundary}")
            lower_predicate = f"{key} >= {boundary}"
        return [*predicates, f"{lower_predicate} OR {key} IS NULL"]

    def _first_value(self, query: str) -> int | None:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getObject(1) if result.next() else None

    def _connect(self) -> AbstractContextManager[JavaObject]:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _access(self, table: str) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": table}


def get_configured_database(spark: SparkSession) -> Database:
    """Build a `Database` from `spark.fenceline.jdbc.url`, `.user`, `.password`, `.connections` and related settings."""
    settings = spark.conf.getAll.items()
    options = {
        name.removeprefix(JDBC_SETTINGS): value
        for name, value in settings
        if name.startswith(JDBC_SETTINGS)
    }
    if "url" not in options:
        raise RuntimeError(
            f"Set {JDBC_SETTINGS}url to a database that all executors can reach."
        )
    url = options.pop("url")
    connections = int(options.pop("connections", Database.connections))
    return Database(spark, url, options, connections)


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to an embedded one in local mode when no JDBC URL is set.

    The embedded Derby database is deleted on exit. It needs no server, but other processes cannot access it.
    """
    if spark.conf.get(f"{JDBC_SETTINGS}url", None) or not is_local_mode(spark):
        yield get_configured_database(spark)
    else:
        with _embedded_database(spark) as database:
            yield database


@contextmanager
def _embedded_database(spark: SparkSession) -> Iterator[Database]:
    java = spark.sparkContext._jvm.java
    # Prevent Derby from writing a log file to the working directory. Errors still propagate to the caller.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with tempfile.TemporaryDirectory(prefix="fenceline-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/{uuid.uuid4().hex}"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            yield Database(spark, url)
        finally:
            try:
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")
            except Py4JJavaError as error:
                # Derby reports a clean shutdown as an error.
                if error.java_exception.getSQLState() != _SQLSTATE_DERBY_SHUTDOWN:
                    raise
