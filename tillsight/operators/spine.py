"""The dense reporting grid: every year-to-date day x store x channel x payment type x universe.

Members come from the sales table, so a store without sales has no grid rows, and a null is a
member like any value. The grid is by definition the product of four member sets. Each set is
written as a small table first, so Spark plans the product with their real sizes and every build
reads the sources anew. Making the grid's rows again from these sets costs less than reading or
shuffling them, so they are divided among the tasks before they are multiplied.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import INSTORE, OUTSTORE, ReportParams
from tillsight.functions import calendar_month, calendar_year, iso_week
from tillsight.sources.store import keep

STORE_MEMBER_COLUMNS = ("cnt_country_code", "store_name", "store_number", "cur_code_currency")
SPINE_COLUMNS: tuple[str, ...] = (
    "year", "month", "week", "cnt_country_code", "store_name", "store_number",
    "cur_code_currency", "type_canal", "unv_label", "mop", "the_date_transaction",
    "the_date_transaction_comp",
)
# The member sets' columns, in the grid's display order: ordering the grid by all of them is
# the same as ordering it by each set's own order in turn.
MEMBER_ORDERS: tuple[tuple[str, ...], ...] = (
    ("the_date_transaction", "the_date_transaction_comp"),
    ("cnt_country_code", "store_number", "store_name", "cur_code_currency", "type_canal"),
    ("mop",),
    ("unv_label",),
)

# What divides the grid among tasks: columns that the comparison matches on both of its sides.
DIVIDED_BY: tuple[str, ...] = ("cnt_country_code", "store_name", "store_number", "type_canal", "mop")


def spine_store_channels(cash_fact: DataFrame) -> DataFrame:
    """Distinct store tuples of the sales table, each in both channels."""
    channels = F.explode(F.array(F.lit(INSTORE), F.lit(OUTSTORE))).alias("type_canal")
    return cash_fact.select(*STORE_MEMBER_COLUMNS).distinct().select(*STORE_MEMBER_COLUMNS, channels)


def spine_payment_types(cash_fact: DataFrame) -> DataFrame:
    return cash_fact.select("mop").distinct()


def spine_universes(cash_fact: DataFrame) -> DataFrame:
    return cash_fact.select("unv_label").distinct()


def year_to_date_days(calendar: DataFrame, params: ReportParams) -> DataFrame:
    """Calendar days from 1 January of the run date's year to the run date, with date parts."""
    day = F.col("day_id_day")
    return calendar.where(day.between(F.lit(params.year_start), F.lit(params.as_of))).select(
        "day_id_day",
        "day_id_day_comp",
        calendar_year(day).alias("year"),
        calendar_month(day).alias("month"),
        iso_week(day).alias("week"),
    )


def spine_members(cash_fact: DataFrame, calendar: DataFrame, params: ReportParams) -> list[DataFrame]:
    """The grid's four member sets, in the order of :data:`MEMBER_ORDERS`."""
    days = year_to_date_days(calendar, params).select(
        "year", "month", "week",
        F.col("day_id_day").alias("the_date_transaction"),
        F.col("day_id_day_comp").alias("the_date_transaction_comp"),
    )
    return [days, spine_store_channels(cash_fact), spine_payment_types(cash_fact), spine_universes(cash_fact)]


def grid_product(members: list[DataFrame]) -> DataFrame:
    """Every combination of the member sets' rows.

    Stores and payment types are divided among the tasks by :data:`DIVIDED_BY` before days and universes multiply
    them, so a join on these columns and others finds the grid's rows in place. Rows that differ only in their
    universe follow each other, which keeps written grids small."""
    days, stores, payments, universes = [keep(df) for df in members]
    spark = days.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    divided = stores.crossJoin(F.broadcast(payments)).repartition(tasks, *DIVIDED_BY)
    return divided.crossJoin(F.broadcast(days)).crossJoin(F.broadcast(universes))


def reporting_spine(cash_fact: DataFrame, calendar: DataFrame, params: ReportParams) -> DataFrame:
    """One row per year-to-date day x store tuple x channel x payment type x universe."""
    return grid_product(spine_members(cash_fact, calendar, params)).select(*SPINE_COLUMNS)


def ordered_product(members: list[DataFrame]) -> DataFrame:
    """The product of ``members`` with each row's 1-based position in display order; nulls sort
    after values.

    A row's position follows from its rank in each member set, ``1 + sum((rank - 1) * size of the
    sets after it)``, so the grid is never sorted. Ranking takes one task per set, which holds
    one member set and no grid rows."""
    ranked, sizes = [], []
    for i, (member, columns) in enumerate(zip(members, MEMBER_ORDERS)):
        order = Window.orderBy(*[F.col(c).asc_nulls_last() for c in columns])
        ranked.append(keep(member.withColumn(f"_rank{i}", F.row_number().over(order))))
        sizes.append(ranked[-1].count())
    position = F.lit(1).cast("long")
    for i in range(len(ranked)):
        position = position + (F.col(f"_rank{i}") - 1) * F.lit(math.prod(sizes[i + 1 :])).cast("long")
    return grid_product(ranked).select(*SPINE_COLUMNS, position.alias("row_number"))


def ordered_spine(cash_fact: DataFrame, calendar: DataFrame, params: ReportParams) -> DataFrame:
    """The grid with each row's position in display order."""
    return ordered_product(spine_members(cash_fact, calendar, params))
