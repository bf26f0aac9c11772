"""Joins of receipt lines to their dimensions, deliveries, payments and taxes.

Two families live here:

* the plain joins (``join_dimensions`` .. ``join_line_tax``), which pair rows exactly as the
  report's join does, repeats multiplying repeats;
* the reduced many-sides (``delivery_channels``, ``known_payments``, ``line_tax_rates``) that the
  sales build joins instead. They keep one row per distinct value the build outputs
  (channel, payment type and group, tax-rate text). Because every sales row set is made distinct
  on those outputs anyway, the reduction changes no result, but it collapses repeated and
  same-valued rows map-side before the shuffle, so a transaction with many deliveries or
  payments never multiplies the receipt lines by more than its number of distinct values.

Dimension joins are left to Spark's planner: the dimensions are read from files whose size Spark
knows, so it broadcasts them while they stay under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join beyond it (adaptive execution re-checks with runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import EXCLUDED_TAX_NAMES
from tillsight.functions import classify_channel, format_tax_rate

TXN = "the_transaction_id"
LINE = "tdt_num_line"


def join_dimensions(
    lines: DataFrame, sku: DataFrame, currency: DataFrame, business_unit: DataFrame
) -> DataFrame:
    """Each receipt line with its article, currency and store; a line missing any of them drops."""
    return (
        lines.join(sku, "sku_idr_sku")
        .join(currency, "cur_idr_currency")
        .join(business_unit, "but_idr_business_unit")
    )


def join_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each receipt line paired with every delivery row of its transaction (exact id text)."""
    return lines.join(deliveries, TXN)


def valid_tenders(tenders: DataFrame, tender_types: DataFrame) -> DataFrame:
    """Payments whose payment type exists, with the type's label (``mop``) and group."""
    types = tender_types.select(
        "tnt_idr_tender_type", F.col("tnt_tender_type").alias("mop"), "tnt_tender_group"
    )
    return tenders.join(types, "tnt_idr_tender_type")


def join_tenders(lines: DataFrame, tenders: DataFrame, tender_types: DataFrame) -> DataFrame:
    """Each receipt line paired with every payment of its transaction that has a known type.

    A payment-less line would get a null type and then fail the type join, so the pairing is
    in effect an inner join."""
    return lines.join(valid_tenders(tenders, tender_types), TXN)


def reportable_taxes(taxes: DataFrame) -> DataFrame:
    """Tax rows that take part in the tax-rate join: a name that is known and not excluded."""
    return taxes.where(~F.col("txt_tax_name").isin(*EXCLUDED_TAX_NAMES))


def join_line_tax(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Each receipt line with every reportable tax row of the same transaction and line number;
    a line without one is kept once with null tax columns."""
    tax = reportable_taxes(taxes).withColumnRenamed("ttx_num_line", LINE)
    return lines.join(tax, [TXN, LINE], "left")


def delivery_channels(deliveries: DataFrame) -> DataFrame:
    """Distinct (transaction, channel) pairs; a code without a channel gives a null channel."""
    return deliveries.select(TXN, classify_channel().alias("type_canal")).distinct()


def known_payments(tenders: DataFrame, tender_types: DataFrame) -> DataFrame:
    """Distinct (transaction, payment type, payment group) of payments with a known type."""
    return valid_tenders(tenders, tender_types).select(TXN, "mop", "tnt_tender_group").distinct()


def line_tax_rates(taxes: DataFrame) -> DataFrame:
    """Distinct (transaction, line, tax-rate text) of reportable tax rows. Rates that round to
    the same text are one value, as the text is what keys the sales table."""
    return (
        reportable_taxes(taxes)
        .select(
            TXN,
            F.col("ttx_num_line").alias(LINE),
            format_tax_rate("f_amt_percent").alias("tax_rate"),
        )
        .distinct()
    )
