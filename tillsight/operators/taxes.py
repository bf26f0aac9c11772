"""The monthly tax statement of the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import ReportParams
from tillsight.functions import calendar_month, calendar_year, select_measure, use_initial
from tillsight.operators.joins import LINE, TXN, reportable_taxes
from tillsight.operators.lines import source_rows
from tillsight.sources import Sources

DECLARED_BY = ("but_num_business_unit", "cnt_country_code", "year", "month", "cur_code_currency", "tax_rate")


def single_tax_rates(taxes: DataFrame) -> DataFrame:
    """(transaction, line, tax_rate) of the lines whose reportable tax rows agree on one rate."""
    rates = reportable_taxes(taxes).groupBy(TXN, F.col("ttx_num_line").alias(LINE)).agg(
        F.min("f_amt_percent").alias("tax_rate"), F.max("f_amt_percent").alias("_highest")
    )
    return rates.where("tax_rate = _highest").drop("_highest")


def tax_declaration(src: Sources, params: ReportParams) -> DataFrame:
    """Per store, month, currency and tax rate: the net sales and the tax of all in-scope receipt lines, each counted
    once, and the number of lines whose tax is more than a cent off their rate.

    The rate is null for lines without a rate and for lines with several. Lines without an article count too."""
    # Repeated rows go after the join: they lie in one partition there.
    rows = source_rows(src, params).join(single_tax_rates(src.transaction_tax), [TXN, LINE], "left").distinct()
    initial = F.col("has_article") & use_initial()
    lines = rows.select(
        "but_num_business_unit", "cnt_country_code",
        calendar_year("the_date_transaction").alias("year"), calendar_month("the_date_transaction").alias("month"),
        "cur_code_currency", "tax_rate",
        select_measure("f_to_tax_ex_initial", "f_to_tax_ex", initial).alias("net"),
        select_measure("f_amt_tax_initial", "f_amt_tax", initial).alias("tax"),
    )
    # In hundredths, so that nothing is divided and rounded.
    off_rate = F.abs(F.col("tax") * 100 - F.col("net") * F.col("tax_rate")) > 1
    return lines.groupBy(*DECLARED_BY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,4)").alias("amount_excluding_tax"),
        F.coalesce(F.sum("tax"), F.lit(0)).cast("decimal(38,4)").alias("tax_amount"),
        F.count_if(off_rate).alias("mismatched_lines"),
    )
