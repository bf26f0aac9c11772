"""The till report as a sequence of table builds.

:class:`CashReport` binds the sources, the parameters and a table store. Its ``build_*`` methods
write the report tables in dependency order; each later table reads the written sales
table rather than recomputing it, so the sales table is the one materialised stage that the
daily cells, the grid, the comparison and the display table share.
"""

from __future__ import annotations

import concurrent.futures
import contextvars
import dataclasses
import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import ReportParams, apply_recommended_conf
from tillsight.operators import facts, lines, periods, spine
from tillsight.sources import Sources, TableStore
from tillsight.sources.store import Version, discarding_kept

REPORT_TABLES = ("cash_fact", "cash_fact_formatted", "reporting_spine", "period_comparison")
PREVIEW = "active_payment_preview"
# The sales table is stored by calendar month, so a window of recent days only renews the months it touches.
MONTHS = ("year", "month")
# What is made of the sales table month by month, and so renewed month by month.
MONTHLY = {"daily_cells": facts.daily_cells, "cash_fact_formatted": facts.cash_fact_formatted}


@dataclasses.dataclass
class RefreshResult:
    """Row count of each table a refresh wrote, and the spot-check preview, a table of its own."""

    row_counts: DataFrame
    preview: DataFrame


class CashReport:
    """One report run over a set of sources with fixed parameters."""

    def __init__(
        self,
        sources: Sources,
        params: ReportParams,
        store: TableStore | None = None,
        source_dir: str = "",
    ):
        self.sources = sources
        self.params = params.resolved(sources.transaction_detail.sparkSession)
        self.source_dir = source_dir
        self._store = store
        self._rows: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        params: ReportParams | None = None,
        store: TableStore | None = None,
    ) -> "CashReport":
        """Load and check the sources under ``source_dir``; resolve the run date once."""
        apply_recommended_conf(spark)
        params = (params or ReportParams()).resolved(spark)
        return cls(Sources.load(spark, source_dir), params, store, source_dir)

    @property
    def spark(self) -> SparkSession:
        return self.sources.transaction_detail.sparkSession

    @property
    def store(self) -> TableStore:
        if self._store is None:
            self._store = TableStore.for_dataset(self.spark, self.source_dir, self.params)
        return self._store

    # Line sets and the sales table, as lazy frames.

    def line_rows(self) -> DataFrame:
        if self._rows is None:
            self._rows = lines.line_rows(self.sources, self.params)
        return self._rows

    def all_channel_lines(self) -> DataFrame:
        return lines.all_channel_lines(self.line_rows())

    def offline_lines(self) -> DataFrame:
        return lines.offline_lines(self.line_rows())

    def union_line_sets(self) -> DataFrame:
        return lines.union_line_sets(self.line_rows(), self.params.align_union)

    def cash_fact(self) -> DataFrame:
        return lines.cash_fact(self.line_rows(), self.params.align_union)

    # Written tables.

    def _write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> Version:
        return self.store.write(df, name, partition_by, self.params.as_of)

    def build_cash_fact(self) -> DataFrame:
        """Write the sales table (by month), replacing any earlier version; return the table. Tables made of the
        earlier version go."""
        version = self._write(self.cash_fact(), "cash_fact", MONTHS)
        self.store.publish(version, withdrawn=(*MONTHLY, *REPORT_TABLES, PREVIEW))
        return self.store.read(version)

    def build_cash_fact_formatted(self, cash_fact: DataFrame) -> DataFrame:
        return self.store.replace(facts.cash_fact_formatted(cash_fact), "cash_fact_formatted", MONTHS, self.params.as_of)

    def reporting_spine(self, cash_fact: DataFrame) -> DataFrame:
        """The grid, made from its written member sets by whatever reads it."""
        return spine.reporting_spine(cash_fact, self.sources.day_calendar, self.params)

    def write_reporting_spine(self, grid: DataFrame) -> DataFrame:
        return self.store.replace(grid, "reporting_spine", as_of=self.params.as_of)

    def build_reporting_spine(self, cash_fact: DataFrame) -> DataFrame:
        return self.write_reporting_spine(self.reporting_spine(cash_fact))

    def period_comparison(self, grid: DataFrame, cells: DataFrame) -> DataFrame:
        return periods.period_comparison(grid, cells, self.sources.day_calendar, self.params)

    def build_period_comparison(self, grid: DataFrame, cash_fact: DataFrame) -> DataFrame:
        comparison = self.period_comparison(grid, facts.daily_cells(cash_fact))
        return self.store.replace(comparison, "period_comparison", as_of=self.params.as_of)

    def _write_comparison(self, grid: DataFrame, cells: Version) -> list[Version]:
        """The comparison and its preview."""
        made = self.period_comparison(grid, self.store.read(cells))
        comparison = self._write(made, "period_comparison")
        preview = periods.active_payment_preview(self.store.read(comparison), self.params.preview_rows)
        return [comparison, self._write(preview, PREVIEW)]

    def refresh(self) -> RefreshResult:
        """Rebuild all report tables from the sources, the sales table first, the others from it as written.

        They are published together at the end, so a stop at any point leaves all tables of the last refresh. The
        daily cells, the display table and the grid do not need each other and are written at the same time."""
        with discarding_kept(self.spark):
            cash_fact = self._write(self.cash_fact(), "cash_fact", MONTHS)
            rows = self.store.read(cash_fact)
            writes = {name: functools.partial(self._write, make(rows), name, MONTHS) for name, make in MONTHLY.items()}
            grid = self.reporting_spine(rows)
            writes["reporting_spine"] = functools.partial(self._write, grid, "reporting_spine")
            with concurrent.futures.ThreadPoolExecutor(len(writes)) as pool:
                started = {name: pool.submit(contextvars.copy_context().run, write) for name, write in writes.items()}
                made = {name: future.result() for name, future in started.items()}
            versions = [cash_fact, *made.values(), *self._write_comparison(grid, made["daily_cells"])]
            self.store.publish(*versions)
        written = {version.name: self.store.read(version) for version in versions}
        counts = [
            written[name].agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name in REPORT_TABLES
        ]
        return RefreshResult(functools.reduce(DataFrame.unionAll, counts), written[PREVIEW])

    def refresh_window(self, refresh_from: dt.date) -> DataFrame:
        """Recompute the sales table's days from ``refresh_from`` to the run date; return the table.

        If the table was last brought up to date for an earlier day, the days since then are recomputed too.
        Groups dated in the window are rebuilt from the lines of those days only (the date filter reaches the
        scan) and days before it are kept as written. Only the months of the window are renewed, in the sales table and
        in the tables made of it month by month; the grid and the comparison, where there are any, are rebuilt from
        the daily cells. All are published together."""
        tables = self.store.published()
        if "cash_fact" not in tables:
            self.build_cash_fact()
            tables = self.store.published()
        older = tables["cash_fact"]
        start = max(min(refresh_from, older.as_of + dt.timedelta(days=1)), self.params.start_date)
        window = lines.line_rows(self.sources, dataclasses.replace(self.params, start_date=start))

        def month_of(partition: dict[str, str]) -> tuple[int, int]:
            return int(partition["year"]), int(partition["month"])

        first = (start.year, start.month)
        with discarding_kept(self.spark):
            begun = self.store.read(older.where(lambda p: month_of(p) == first))
            kept = begun.where(F.col("the_date_transaction") < F.lit(start))
            renewed = self._write(kept.unionByName(lines.cash_fact(window, self.params.align_union)), "cash_fact", MONTHS)
            versions = {"cash_fact": renewed}
            for name in MONTHLY.keys() & tables.keys():
                versions[name] = self._write(MONTHLY[name](self.store.read(renewed)), name, MONTHS)
            versions = {
                name: version.with_partitions_of(tables[name].where(lambda p: month_of(p) < first))
                for name, version in versions.items()
            }
            table = self.store.read(versions["cash_fact"])
            others = []
            if "period_comparison" in tables and "daily_cells" in versions:
                grid = self.reporting_spine(table)
                others = [self._write(grid, "reporting_spine"), *self._write_comparison(grid, versions["daily_cells"])]
            self.store.publish(*versions.values(), *others)
        return table
