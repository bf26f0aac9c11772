"""Regroupings of the sales table: by line without payments, display text, daily cells, weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import MEASURES, MONEY_MEASURES
from tillsight.functions import format_amount
from tillsight.operators.lines import LINE_COLUMNS, sum_measures

PAYMENT_COLUMNS = ("tnt_tender_group", "mop")
# Columns of the sales table with payment types summed away, in output order.
BY_LINE_COLUMNS: tuple[str, ...] = tuple(c for c in LINE_COLUMNS if c not in PAYMENT_COLUMNS)
BY_LINE_KEYS: tuple[str, ...] = tuple(c for c in BY_LINE_COLUMNS if c not in MEASURES)

# The cell of the daily comparison: store, channel, day, payment type, country and universe.
CELL_KEYS: tuple[str, ...] = (
    "store_name", "store_number", "type_canal", "the_date_transaction", "mop",
    "cnt_country_code", "unv_label",
)
# Daily cells are stored by month and apart by currency.
DAILY_KEYS: tuple[str, ...] = ("year", "month", *CELL_KEYS, "cur_code_currency")


def cash_fact_by_line(cash_fact: DataFrame) -> DataFrame:
    """Sum the sales table over its payment columns; copies of a line under several payment
    types add up."""
    return sum_measures(cash_fact, BY_LINE_KEYS).select(*BY_LINE_COLUMNS)


def cash_fact_formatted(cash_fact: DataFrame) -> DataFrame:
    """The sales table by line with its four amounts as 16-character display text."""
    by_line = cash_fact_by_line(cash_fact)
    return by_line.select(
        *[format_amount(c).alias(c) if c in MONEY_MEASURES else F.col(c) for c in BY_LINE_COLUMNS]
    )


def period_cells(cash_fact: DataFrame, keys: tuple[str, ...] = CELL_KEYS) -> DataFrame:
    """Per cell: the number of sales rows and the sums of the five measures. Nulls group together."""
    return sum_measures(cash_fact, keys, F.count(F.lit(1)).alias("row_count")).select(*keys, "row_count", *MEASURES)


def daily_cells(cash_fact: DataFrame) -> DataFrame:
    """The cells of the sales table by month and currency: all that the daily comparison reads of it."""
    return period_cells(cash_fact, DAILY_KEYS)


def weekly_store_totals(cash_fact: DataFrame) -> DataFrame:
    """Quantity and sales per calendar year, ISO week, store number, channel and payment type."""
    return cash_fact.groupBy("year", "week", "store_number", "type_canal", "mop").agg(
        F.sum("item_quantity").cast("long").alias("item_quantity"),
        F.sum("amount_including_tax").cast("decimal(38,4)").alias("amount_including_tax"),
    )
