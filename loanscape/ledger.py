"""DataFrame access to the stored tables, as full history or a single-period snapshot."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanscape.filters import ReportFilter
from loanscape.operators.joins import merge_on_loan_key
from loanscape.operators.periods import collect_periods
from loanscape.runtime import with_session_settings
from loanscape.schema import DATE, HISTORY_TABLES, PERIOD, STORED_TABLES, TABLES
from loanscape.sources.catalog import BUCKET_JOIN_SETTINGS, is_bucketed_by_loan
from loanscape.sources.footers import get_max_date
from loanscape.sources.partitions import discover_layout, period_of
from loanscape.sources.store import TableStore

_CATALOG = "catalog:"


class Ledger:
    """Access to tables by name, as in ``ledger["loans"]``. Each is opened once, on first use.

    ``reader`` is any function that maps a table name to a DataFrame, such as ``spark.table``.
    """

    is_bucketed = False

    def __init__(self, reader: Callable[[str], DataFrame]):
        self._read = cache(reader)

    @staticmethod
    def open(spark: SparkSession, location: str) -> Ledger:
        """Open a warehouse at a single commit, or a directory of Parquet tables.

        A location of the form ``catalog:<schema>`` refers to a schema in the Spark catalog.
        """
        if location.startswith(_CATALOG):
            return CatalogLedger(spark, location.removeprefix(_CATALOG))
        return StoredLedger(TableStore(spark, location))

    @staticmethod
    def of(tables: Mapping[str, DataFrame]) -> Ledger:
        """Create a ledger from existing DataFrames."""
        return Ledger(tables.__getitem__)

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    @cached_property
    def latest_period(self) -> date | None:
        """The latest period in ``loans``. Satellite tables may have newer ones during a load."""
        return self.greatest("loans", PERIOD)

    @cached_property
    def periods(self) -> list[date]:
        """The periods in ``loans``, in ascending order."""
        return collect_periods(self["loans"])

    def greatest(self, table: str, column: str) -> date | None:
        """Return the maximum of a history table's date column across all periods."""
        return self[table].selectExpr(f"max({column})").first()[0]

    def history(self, *tables: str) -> DataFrame:
        """Inner-join the named tables on the loan key across all periods, keeping all columns."""
        return reduce(merge_on_loan_key, map(self._read, tables))

    def snapshot(
        self, filters: ReportFilter | None = None, period: date | None = None
    ) -> Snapshot:
        """Return the snapshot for ``period``, defaulting to the latest regardless of filters."""
        return Snapshot(self, period or self.latest_period, filters)

    def last_two_snapshots(self) -> tuple[Snapshot, Snapshot]:
        """Return the previous and latest snapshots. A missing period gives an empty snapshot."""
        *_, previous, latest = (None, None, *self.periods)
        return Snapshot(self, previous), Snapshot(self, latest)

    def create_views(self) -> None:
        """Register the six stored tables as temporary views under their own names."""
        for table in STORED_TABLES:
            self[table].createOrReplaceTempView(table)


class StoredLedger(Ledger):
    """A store-backed ledger. Periods come from partition names, max dates from file footers."""

    def __init__(self, store: TableStore):
        self._store, self._link = store, cache(store.link)
        self._layout = cache(
            lambda table: discover_layout(store.spark, self._link(table))
        )
        super().__init__(lambda table: store.read_part(self._link(table)))

    @cached_property
    def periods(self) -> list[date]:
        layout = self._layout("loans")
        periods = set(layout.partitions.values())
        if layout.plain:
            unpartitioned = replace(self._link("loans"), folders=layout.plain)
            periods.update(collect_periods(self._store.read_part(unpartitioned)))
        return sorted(periods)

    def greatest(self, table: str, column: str) -> date | None:
        schema = self._link(table).schema
        return get_max_date(self._store.spark, self._layout(table), schema, column)


class CatalogLedger(Ledger):
    """A catalog-backed ledger with history partitioned by period, as listed in the catalog."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark, self._schema = spark, schema
        super().__init__(
            lambda table: spark.table(f"{schema}.{table}")[TABLES[table].names]
        )

    @cached_property
    def latest_period(self) -> date | None:
        return max(self.periods, default=None)

    @cached_property
    def periods(self) -> list[date]:
        partitions_df = self._spark.sql(
            "SHOW PARTITIONS IDENTIFIER(?)", [f"{self._schema}.loans"]
        )
        return sorted(period_of(row.partition) for row in partitions_df.collect())

    @cached_property
    def is_bucketed(self) -> bool:
        """Whether every history table is bucketed by loan number, as published tables are."""
        return all(
            is_bucketed_by_loan(self._spark, f"{self._schema}.{t}")
            for t in HISTORY_TABLES
        )

    def history(self, *tables: str) -> DataFrame:
        """Join the named tables. Bucketed tables avoid a shuffle, here and in downstream joins.

        This needs a config override, so the result is bound to a separate session to leave the
        caller's session unchanged.
        """
        df = super().history(*tables)
        return (
            with_session_settings(df, BUCKET_JOIN_SETTINGS) if self.is_bucketed else df
        )


class Snapshot:
    """The ledger at a single period, restricted to loans that match the report filters.

    The period is pushed down to every scan as a literal, so the history is pruned to one partition.
    """

    def __init__(
        self, ledger: Ledger, period: date | None, filters: ReportFilter | None = None
    ):
        self.ledger = ledger
        self.period = period
        self._conditions = filters.by_table() if filters else {}

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, filters: ReportFilter | None = None
    ) -> Snapshot:
        """Open the latest snapshot of the tables at ``location``."""
        return Ledger.open(spark, location).snapshot(filters)

    @cached_property
    def day(self) -> Column:
        """The period as a date literal; null for an empty ledger."""
        return lit(self.period and self.period.isoformat()).cast(DATE)

    def rows(self, *tables: str) -> DataFrame:
        """Inner-join the named history tables, returning one row per loan matching the filters."""
        join_tables = list(tables)
        join_tables += [
            "loans" if table == "countries" else table for table in self._conditions
        ]
        dfs = map(self._slice, dict.fromkeys(join_tables))
        return reduce(lambda left, right: left.join(right, "loan_number"), dfs)

    @cached_property
    def _at_period(self) -> Column:
        return col(PERIOD) == self.day

    def _slice(self, table: str) -> DataFrame:
        df = self._passing(table).filter(self._at_period).drop(PERIOD)
        if table == "loans" and "countries" in self._conditions:
            df = df.join(self._passing("countries"), "country_code", "left_semi")
        return df

    def _passing(self, table: str) -> DataFrame:
        df = self.ledger[table]
        return df.filter(self._conditions[table]) if table in self._conditions else df
