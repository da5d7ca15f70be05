"""JDBC access to an external SQL database. Executors read and write rows; the driver only runs DDL and deletes."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from branchvoice.session import is_local_mode
from branchvoice.sources import scratch

JDBC_CONF_PREFIX = "spark.branchvoice.jdbc."
DEFAULT_OPTIONS = {"batchsize": "1000", "numPartitions": "8", "fetchsize": "1000"}


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary key, other NOT NULL columns, and maximum string lengths in code points."""

    key: str | None = None
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Database:
    """A database configured with Spark JDBC ``options``: ``url``, ``user``, ``password``, ``numPartitions``, etc.

    Tables are named ``namespace.table``, and all DDL is standard SQL.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by the ``spark.branchvoice.jdbc.<option>`` settings.

        If ``url`` is unset, a local-mode session gets a new embedded Derby database, visible only to that process.
        """
        jdbc_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }
        options = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in jdbc_conf.items()
        }
        if "url" in options:
            return cls(spark, options)
        if is_local_mode(spark):
            scratch_uri = urlparse(scratch.new_scratch_path(spark, "database"))
            if scratch_uri.scheme in ("", "file"):
                return cls.embedded(spark, scratch_uri.path, options)
        raise RuntimeError(
            f"Set {JDBC_CONF_PREFIX}url to a database that every executor can reach"
        )

    @classmethod
    def embedded(
        cls, spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
    ) -> "Database":
        """Return a Derby database in a new local ``folder``, for testing. It runs in Spark's JVM and opens no port."""
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}.log"
        )
        return cls(
            spark, {**(options or {}), "url": f"jdbc:derby:{folder};create=true"}
        )

    def create_namespace(self, namespace: str) -> None:
        """Create ``namespace`` if it does not exist."""
        with self._connect() as connection:
            existing = [
                name.lower()
                for (name,) in _values(
                    connection.getMetaData().getSchemas(), "TABLE_SCHEM"
                )
            ]
        if namespace.lower() not in existing:
            self.execute(f"CREATE SCHEMA {namespace}")

    def recreate(
        self, table: str, template_df: DataFrame, constraints: TableConstraints
    ) -> None:
        """Drop and recreate ``table`` with the schema of ``template_df``. Strings with no max length are unbounded."""
        dialect = self._dialect()
        required = {constraints.key, *constraints.required}

        def build_column_ddl(column) -> str:
            name = column.name()
            sql_type = (
                self._jdbc()
                .JdbcUtils.getJdbcType(column.dataType(), dialect)
                .databaseTypeDefinition()
            )
            if name in constraints.max_lengths:
                sql_type = self._short_text(
                    constraints.max_lengths[name], name in required
                )
            return f"{dialect.quoteIdentifier(name)} {sql_type}" + " NOT NULL" * (
                name in required
            )

        definitions = [
            build_column_ddl(column) for column in template_df._jdf.schema().fields()
        ]
        definitions += (
            [f"PRIMARY KEY ({dialect.quoteIdentifier(constraints.key)})"]
            if constraints.key
            else []
        )
        drop_statements = [f"DROP TABLE {table}"] if self.describe(table) else []
        self.execute(
            *drop_statements, f"CREATE TABLE {table} ({', '.join(definitions)})"
        )

    def describe(self, table: str) -> TableConstraints | None:
        """Return the constraints of ``table``, including the size of every text column, or None if it does not exist."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            namespace, name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            ).split(".")
            metadata_fields = "COLUMN_NAME", "IS_NULLABLE", "TYPE_NAME", "COLUMN_SIZE"
            columns = list(
                _values(
                    metadata.getColumns(None, namespace, name, None), *metadata_fields
                )
            )
            keys = [
                key
                for (key,) in _values(
                    metadata.getPrimaryKeys(None, namespace, name), "COLUMN_NAME"
                )
            ]
        required = [
            column
            for column, nullable, _, _ in columns
            if nullable == "NO" and column not in keys
        ]
        sizes = {
            column: int(size)
            for column, _, sql_type, size in columns
            if sql_type.upper() in ("VARCHAR", "CLOB")
        }
        return (
            TableConstraints(",".join(keys) or None, required, sizes)
            if columns
            else None
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` in batches over parallel connections."""
        df.write.format("jdbc").options(**self._options(table)).mode("append").save()

    def delete(self, table: str, column: str, values: Sequence[int]) -> None:
        """Delete the rows where ``column`` is in ``values``, a short list of integers."""
        quoted_column = self._dialect().quoteIdentifier(column)
        self.execute(
            *(
                f"DELETE FROM {table} WHERE {quoted_column} = {value:d}"
                for value in values
            )
        )

    def read(
        self,
        table: str,
        column: str,
        lower_bound: int,
        upper_bound: int,
        ltz_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read ``table`` in parallel, partitioned on an integer ``column``. The bounds set the stride, not a filter.

        Timestamps are read as ``timestamp_ntz``, except for those in ``ltz_columns``.
        """
        partition_options = {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        timestamp_options = {
            "preferTimestampNTZ": True,
            "customSchema": ", ".join(f"{name} timestamp" for name in ltz_columns),
        }
        return (
            self.spark.read.format("jdbc")
            .options(
                **{**self._options(table), **partition_options, **timestamp_options}
            )
            .load()
        )

    def execute(self, *statements: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for statement in statements:
                jdbc_statement.executeUpdate(statement)

    def _short_text(self, max_code_points: int, required: bool) -> str:
        if not self.options["url"].startswith("jdbc:derby:"):
            return f"VARCHAR({max_code_points})"
        # Derby measures length in UTF-16 code units, and only accepts null strings from Spark in CLOB columns.
        return f"{'VARCHAR' if required else 'CLOB'}({2 * max_code_points})"

    def _connect(self) -> closing:
        options = self._jdbc().JDBCOptions(
            self.spark._jvm.PythonUtils.toScalaMap(self._options("unused"))
        )
        return closing(self._dialect().createConnectionFactory(options).apply(-1))

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _options(self, table: str) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.options, "dbtable": table}


def _values(result_set, *columns: str) -> Iterator[list[str]]:
    while result_set.next():
        yield [result_set.getString(column) for column in columns]
