"""Read and write the staging table in a relational database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanscape.errors import LedgerError
from loanscape.runtime import Scratch, is_local
from loanscape.schema import STAGING_COLUMNS, TEXT_LIMITS

logger = logging.getLogger(__name__)

SETTING_PREFIX = "spark.loanscape.database"

# Databases whose VARCHAR(n) holds n Unicode characters. The others keep Spark's unbounded
# Unicode text type, because their VARCHAR would lose or reject some characters.
_VARCHAR_URL_PREFIXES = ("jdbc:mysql:", "jdbc:mariadb:", "jdbc:postgresql:")
# Rename syntax for dialects that do not use ALTER TABLE; "name" is the unqualified new name.
_RENAME_TEMPLATES = {
    "derby": "RENAME TABLE {old} TO {name}",
    "mariadb": "RENAME TABLE {old} TO {new}",
    "mysql": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{name}'",
}
# Databases that auto-commit DDL but can rename several tables in one atomic statement.
_ATOMIC_RENAME_URL_PREFIXES = ("jdbc:mysql:", "jdbc:mariadb:")
_SLICE_COLUMN = "slice_no"
_SPLIT_COLUMN = "board_approval_date"
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials and maximum number of connections."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """The database in ``spark.loanscape.database.url``, ``.user`` and ``.password``.

        A local session without these gets an in-memory database inside its own process. No
        other process can see that one, so a cluster must name a real database.
        """
        url, user, password = (
            spark.conf.get(f"{SETTING_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        )
        if url:
            return cls(url, user, password)
        if not is_local(spark):
            raise LedgerError(
                f"set {SETTING_PREFIX}.url to a database that executors can reach"
            )
        # Stop embedded Derby from writing a log file to the working directory.
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:loanscape;create=true")

    def jdbc_options(self, table: str) -> dict[str, object]:
        """Return the Spark JDBC options for reading or writing ``table``."""
        credentials = {"user": self.user, "password": self.password}
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
            **{name: value for name, value in credentials.items() if value is not None},
            **self.options,
        }

    def column_type_options(self) -> dict[str, str]:
        """Return the option that sets VARCHAR lengths on text columns, where supported."""
        if not self.url.startswith(_VARCHAR_URL_PREFIXES):
            return {}
        types = ", ".join(
            f"{name} VARCHAR({limit})" for name, limit in TEXT_LIMITS.items()
        )
        return {"createTableColumnTypes": types}

    def renaming(self, old: str, new: str) -> str:
        """Return the SQL statement that renames a table within its schema."""
        template = _RENAME_TEMPLATES.get(
            self.url.split(":")[1], "ALTER TABLE {old} RENAME TO {name}"
        )
        return template.format(old=old, new=new, name=new.rpartition(".")[2])

    def swapping(self, table: str, shadow_table: str, backup_table: str) -> list[str]:
        """Return SQL to rename ``table`` to ``backup_table`` and ``shadow_table`` to ``table``."""
        if self.url.startswith(_ATOMIC_RENAME_URL_PREFIXES):
            return [f"{self.renaming(table, backup_table)}, {shadow_table} TO {table}"]
        return [self.renaming(table, backup_table), self.renaming(shadow_table, table)]


def write_staging(
    df: DataFrame, database: Database, table: str = "import_data"
) -> None:
    """Replace the table with a new one containing the 33 typed staging columns of ``df``.

    Rows are written to a shadow table, one slice per connection and one transaction per slice. If
    an executor is lost just after committing, the retried task duplicates its slice; only the
    affected slices are deleted and rewritten. The existing table stays readable until the swap and
    is dropped only afterwards, so a failed swap loses no data.
    """
    shadow_table = f"{table}_{uuid.uuid4().hex[:8]}"
    spark = df.sparkSession
    slice_expr = f"int(monotonically_increasing_id() % {database.connections:d}) AS {_SLICE_COLUMN}"
    client = _JdbcClient(spark, database)
    with Scratch(spark) as scratch:
        sliced = scratch.table(df.selectExpr(*STAGING_COLUMNS, slice_expr))
        try:
            _write_shadow_table(sliced, database, shadow_table, client)
            client.execute(
                f"ALTER TABLE {shadow_table} DROP COLUMN {client.quoted(_SLICE_COLUMN)}"
            )
            _swap_shadow_table(database, shadow_table, table, client)
        finally:
            if client.has_table(shadow_table):
                client.execute(f"DROP TABLE {shadow_table}")


def _swap_shadow_table(
    database: Database, shadow_table: str, table: str, client: _JdbcClient
) -> None:
    """Replace ``table`` with the shadow table.

    Not every database has transactional DDL, so a partial swap is undone by renaming the backup.
    """
    if not client.has_table(table):
        client.execute(database.renaming(shadow_table, table))
        return
    backup_table = f"{shadow_table}_old"
    try:
        client.execute(*database.swapping(table, shadow_table, backup_table))
    except BaseException:
        if not client.has_table(table):
            client.execute(database.renaming(backup_table, table))
        raise
    client.execute(f"DROP TABLE {backup_table}")


def _write_shadow_table(
    sliced: DataFrame, database: Database, shadow_table: str, client: _JdbcClient
) -> None:
    column = client.quoted(_SLICE_COLUMN)
    count_query = f"(SELECT {column}, COUNT(*) AS n_rows FROM {shadow_table} GROUP BY {column}) counted"
    count_options = {
        **database.jdbc_options(count_query),
        "customSchema": f"{_SLICE_COLUMN} int",
    }
    expected = dict(sliced.groupBy(_SLICE_COLUMN).count().collect())
    pending_df = sliced
    for _ in range(_MAX_WRITE_ATTEMPTS):
        _insert(pending_df, database, shadow_table)
        actual = dict(
            sliced.sparkSession.read.load(format="jdbc", **count_options).collect()
        )
        mismatched = [
            slice_no
            for slice_no, n_rows in expected.items()
            if actual.get(slice_no) != n_rows
        ]
        if not mismatched:
            return
        logger.warning("writing the slices %s of %s again", mismatched, shadow_table)
        client.execute(
            f"DELETE FROM {shadow_table} WHERE {column} IN ({', '.join(map(str, mismatched))})"
        )
        pending_df = sliced.filter(col(_SLICE_COLUMN).isin(mismatched))
    raise LedgerError(
        f"the slices {mismatched} of {shadow_table} never held the right number of rows"
    )


def _insert(sliced: DataFrame, database: Database, table: str) -> None:
    options = {
        "batchsize": 10_000,
        **database.column_type_options(),
    } | database.jdbc_options(table)
    repartitioned_df = sliced.repartitionById(database.connections, _SLICE_COLUMN)
    repartitioned_df.write.save(format="jdbc", mode="append", **options)


class _JdbcClient:
    """Runs the SQL statements that Spark's JDBC source has no API for. Transfers no row data."""

    def __init__(self, spark: SparkSession, database: Database):
        self._jvm, self._database = spark._jvm, database
        self._sources = self._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        )

    def quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def has_table(self, table: str) -> bool:
        with closing(self._open()) as connection:
            return self._sources.JdbcUtils.tableExists(connection, self._options(table))

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction, as far as the database supports transactional DDL."""
        with closing(self._open()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _open(self) -> JavaObject:
        return self._dialect.createConnectionFactory(self._options("none")).apply(-1)

    def _options(self, table: str) -> JavaObject:
        options = {
            name: str(value)
            for name, value in self._database.jdbc_options(table).items()
        }
        return self._sources.JdbcOptionsInWrite(
            self._jvm.PythonUtils.toScalaMap(options)
        )


def get_approval_date_range(df: DataFrame) -> tuple[date, date] | None:
    """Return the min and max approval dates, used as partition bounds by :func:`read_staging`."""
    min_date, max_date = df.selectExpr(
        f"min({_SPLIT_COLUMN})", f"max({_SPLIT_COLUMN})"
    ).first()
    return min_date and (min_date, max_date)


def read_staging(
    spark: SparkSession,
    database: Database,
    table: str = "import_data",
    span: tuple[date, date] | None = None,
) -> DataFrame:
    """Read the full table. A ``span`` of approval dates partitions the read without filtering."""
    options = {"fetchsize": 10_000}
    if span:
        lower, upper = (bound.isoformat() for bound in span)
        options |= {
            "partitionColumn": _SPLIT_COLUMN,
            "lowerBound": lower,
            "upperBound": upper,
        }
    return spark.read.load(format="jdbc", **options | database.jdbc_options(table))
