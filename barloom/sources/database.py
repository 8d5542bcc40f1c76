"""JDBC database access: parallel reads and writes on the executors, coordinated by transactions on the driver."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add

from barloom.functions.times import utc_date
from barloom.storage import is_local_mode

SETTINGS_PREFIX = "spark.barloom.jdbc."

# Stop Derby from writing a log file to the working directory, and set an 80 MB page cache.
_EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.pageCacheSize": "20000",
}
_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from the executors.

    Attributes:
        options: Spark's JDBC options, such as ``url``, ``user`` and ``password``.
        connections: maximum number of tasks that may connect concurrently.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if not (self.options.get("url") or "").startswith("jdbc:"):
            raise ValueError(
                f"incomplete database settings: 'url' ({SETTINGS_PREFIX}url) must be a JDBC address"
            )
        if bool(self.options.get("user")) != bool(self.options.get("password")):
            raise ValueError(
                "incomplete database settings: give both 'user' and 'password', or neither"
            )

    def read(self, table: str, time_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on ``time_column``. Filters are pushed down to the database."""
        reader = self.spark.read.format("jdbc").options(**self.options)
        column_names = {
            name.lower(): name
            for name in reader.load(dbtable=validate_table_name(table)).columns
        }
        if time_column.lower() not in column_names:
            raise ValueError(f"{table} has no column {time_column!r}")
        column = f'"{column_names[time_column.lower()]}"'
        time_range = reader.load(
            dbtable=f"(SELECT MIN({column}) AS oldest, MAX({column}) AS newest FROM {table}) span"
        )
        lower_bound, upper_bound = time_range.select(
            utc_date("oldest"), date_add(utc_date("newest"), 1)
        ).first()
        if lower_bound is None:
            return reader.load(dbtable=table)
        bounds = {
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": self.connections,
        }
        return reader.load(dbtable=table, partitionColumn=column, **bounds)

    def load(self, rows: DataFrame, table: str) -> None:
        """Append rows to an existing table. Each task commits independently, so use this with a staging table."""
        rows.write.format("jdbc").options(**self.options).save(
            dbtable=validate_table_name(table), mode="append"
        )

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        self.execute_all(statements)

    def execute_all(self, statements: Iterable[str]) -> None:
        """Execute statements in a single transaction, consuming the iterable lazily."""
        with self._transaction() as jdbc_statement:
            for sql in statements:
                jdbc_statement.execute(sql)

    def count(self, table: str, condition: str = "1 = 1") -> int:
        """Count the rows matching ``condition``. The count runs in the database."""
        with self._transaction() as jdbc_statement:
            result_set = jdbc_statement.executeQuery(
                f"SELECT COUNT(*) FROM {validate_table_name(table)} WHERE {condition}"
            )
            result_set.next()
            return result_set.getLong(1)

    def has_table(self, table: str) -> bool:
        """Return whether a table is readable. Connection failures raise instead of returning ``False``."""
        with self._transaction() as jdbc_statement:
            try:
                jdbc_statement.executeQuery(
                    f"SELECT 1 FROM {validate_table_name(table)} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                jdbc_statement.getConnection().rollback()
                return False
        return True

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(
            {name: value for name, value in self.options.items() if name != "url"}
        )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def validate_table_name(table: str) -> str:
    """Return the name if it is safe to interpolate into SQL, or raise. Names may come from a hand-edited catalog."""
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options set on the session as ``spark.barloom.jdbc.<option>``."""
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in settings
        if name.startswith(SETTINGS_PREFIX)
    }


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured on the session, or ``None`` if no JDBC options are set."""
    options = get_jdbc_options(spark)
    return Database(spark, options) if options else None


@contextmanager
def configured_or_embedded(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back in local mode to an in-memory Derby database dropped on exit.

    The embedded database opens no port and is only visible to this process, so it cannot be used on a cluster.
    """
    options = get_jdbc_options(spark)
    if options or not is_local_mode(spark):
        yield Database(spark, options)
        return
    for name, value in _EMBEDDED_PROPERTIES.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    url = f"jdbc:derby:memory:barloom{uuid.uuid4().hex}"
    try:
        yield Database(spark, {"url": f"{url};create=true"})
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
