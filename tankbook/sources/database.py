"""Upsert DataFrames into a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tankbook.sources.scratch import is_local_mode, create_scratch_folder
from tankbook.sources.tables import WriteMetrics

URL_CONF_KEY = "spark.tankbook.database.url"

MAX_VARCHAR_LENGTH = 4000

# Spark types that have a different name in standard SQL.
_SQL_TYPES = {"string": f"VARCHAR({MAX_VARCHAR_LENGTH})", "double": "DOUBLE PRECISION"}

# SQLSTATE codes for "table not found" in Derby, PostgreSQL, MySQL and H2, SQL Server, and Db2.
_TABLE_NOT_FOUND_SQLSTATES = {"42X05", "42P01", "42S02", "S0002", "42704"}


@dataclass(frozen=True)
class Database:
    """A JDBC target. ``connections`` limits the number of concurrent write tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    @contextmanager
    def of_session(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield the session's configured database, falling back to embedded Derby in local mode."""
        url = spark.conf.get(URL_CONF_KEY, None)
        if url:
            yield cls(spark, url)
            return
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {URL_CONF_KEY} to a database that all executors can reach."
            )
        _, scratch_path = create_scratch_folder(spark, "database").resolve()
        derby_home = scratch_path.toUri().getPath()
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{derby_home}/derby.log"
        )
        url = f"jdbc:derby:{derby_home}/dashboard"
        try:
            yield cls(spark, url, {"create": "true"})
        finally:
            # Derby reports a clean shutdown by raising an exception.
            with suppress(Py4JJavaError):
                cls(spark, url, {"shutdown": "true"})._connect()

    def read(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a table, using all connections in parallel if given an integer key ``partition_col``."""
        partitions = range(self.connections if partition_col else 0)
        predicates = [
            f'ABS(MOD("{partition_col}", {self.connections})) = {i}' for i in partitions
        ]
        properties = dict(self.properties)
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates or None, properties=properties
        )

    def count(self, table: str) -> int:
        with closing(self._connect()) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def upsert(
        self,
        df: DataFrame,
        table: str,
        key_cols: Sequence[str],
        delete_unmatched: bool = False,
    ) -> WriteMetrics:
        """Upsert ``df`` on ``key_cols``, creating the table if needed.

        Executors load a staging table in parallel. It is then renamed to the target, or merged into
        an existing target in a single transaction, so the change is atomic for readers.
        """
        with closing(self._connect()) as connection, ExitStack() as cleanup:
            execute = connection.createStatement().executeUpdate
            staging_table = self._stage(connection, cleanup, df, key_cols)
            if not _table_exists(connection, table):
                execute(self._renaming().format(staging_table, table))
                return WriteMetrics(inserted=self.count(table))

            columns = _quote_identifiers(df.columns)
            join_condition = " AND ".join(
                f's."{name}" = {table}."{name}"' for name in key_cols
            )
            is_staged = (
                f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"
            )
            with _transaction(connection):
                updated = execute(f"DELETE FROM {table} WHERE {is_staged}")
                if delete_unmatched:
                    execute(f"DELETE FROM {table}")
                written = execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
        return WriteMetrics(inserted=written - updated, updated=updated)

    def _stage(
        self, connection, cleanup: ExitStack, df: DataFrame, key_cols: Sequence[str]
    ) -> str:
        """Load ``df`` into a new staging table with a primary key and return the table name."""
        execute = connection.createStatement().executeUpdate

        def create_staging_table() -> str:
            name = f"staging_{uuid.uuid4().hex}"
            execute(f"CREATE TABLE {name} ({_build_column_ddl(df.schema, key_cols)})")
            cleanup.callback(
                lambda: _table_exists(connection, name)
                and execute(f"DROP TABLE {name}")
            )
            return name

        def add_primary_key(name: str) -> str:
            execute(
                f"ALTER TABLE {name} ADD PRIMARY KEY ({_quote_identifiers(key_cols)})"
            )
            return name

        staging_table = create_staging_table()
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(
            self.url, staging_table, mode="append", properties=dict(self.properties)
        )
        try:
            return add_primary_key(staging_table)
        except Py4JJavaError:
            # A task retried after committing writes its rows twice, so deduplicate them.
            deduplicated_table = create_staging_table()
            execute(
                f"INSERT INTO {deduplicated_table} SELECT DISTINCT * FROM {staging_table}"
            )
            return add_primary_key(deduplicated_table)

    def _renaming(self) -> str:
        is_derby = self.url.startswith("jdbc:derby:")
        return "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def _transaction(connection) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _table_exists(connection, table: str) -> bool:
    try:
        connection.createStatement().executeQuery(
            f"SELECT 1 FROM {table} WHERE 1 = 0"
        ).close()
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
            raise
        return False
    return True


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _build_column_ddl(schema: StructType, key_cols: Sequence[str]) -> str:
    column_types = {column.name: column.dataType.simpleString() for column in schema}
    return ", ".join(
        f'"{name}" {_SQL_TYPES.get(dtype, dtype)}{" NOT NULL" if name in key_cols else ""}'
        for name, dtype in column_types.items()
    )
