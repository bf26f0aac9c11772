"""The line rules applied one at a time, for checking each rule on its own.

Each view pairs receipt lines with what the rule reads and shows the rule's result next to its
inputs, with no filter, so a reviewer can see the rule on every line of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import (
    amount_including_tax,
    calendar_month,
    calendar_year,
    classify_channel,
    format_amount,
    format_tax_rate,
    item_code,
    iso_week,
    model_label,
    select_measure,
    store_number_from_id,
    transaction_day,
    use_initial,
)
from tillsight.operators.joins import LINE, TXN


def _with_article(transaction_detail: DataFrame, sku: DataFrame) -> DataFrame:
    return transaction_detail.join(
        sku.select("sku_idr_sku", "sku_num_sku_r3", "fam_idr_family", "mdl_label"), "sku_idr_sku"
    )


def channel_of_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(TXN, "rdt_idr_reallocated_digital_type", classify_channel().alias("type_canal"))


def item_codes(transaction_detail: DataFrame, sku: DataFrame) -> DataFrame:
    return _with_article(transaction_detail, sku).select(
        TXN, LINE, "tdt_item_id", "sku_num_sku_r3", item_code().alias("item_code")
    )


def initial_measures(transaction_detail: DataFrame, sku: DataFrame) -> DataFrame:
    initial = use_initial()
    return _with_article(transaction_detail, sku).select(
        TXN, LINE,
        initial.alias("use_initial"),
        select_measure("f_qty_item_initial", "f_qty_item", initial).alias("item_quantity"),
        select_measure("f_amt_tax_initial", "f_amt_tax", initial).alias("tax_amount"),
        select_measure("f_to_tax_ex_initial", "f_to_tax_ex", initial).alias("amount_excluding_tax"),
        select_measure("f_amt_discount_initial", "f_amt_discount", initial).alias(
            "discount_amount_including_tax"
        ),
    )


def amounts_including_tax(transaction_detail: DataFrame, sku: DataFrame) -> DataFrame:
    return _with_article(transaction_detail, sku).select(
        TXN, LINE, amount_including_tax(use_initial()).alias("amount_including_tax")
    )


def model_labels(transaction_detail: DataFrame, sku: DataFrame) -> DataFrame:
    return _with_article(transaction_detail, sku).select(
        TXN, LINE, "tdt_item_id", model_label().alias("model_label")
    )


def transaction_calendar_parts(transaction_detail: DataFrame) -> DataFrame:
    """Distinct (receipt, timestamp) pairs with calendar year, month, ISO week and day."""
    ts = F.col("the_date_transaction")
    return transaction_detail.select(TXN, "the_date_transaction").distinct().select(
        TXN, "the_date_transaction",
        calendar_year(ts).alias("year"),
        calendar_month(ts).alias("month"),
        iso_week(ts).alias("week"),
        transaction_day(ts).alias("transaction_day"),
    )


def store_numbers_from_ids(transaction_detail: DataFrame) -> DataFrame:
    return transaction_detail.select(TXN).distinct().select(TXN, store_number_from_id().alias("store_number"))


def tax_rate_texts(taxes: DataFrame) -> DataFrame:
    return taxes.select(
        TXN, "ttx_num_line", "txt_tax_name", "f_amt_percent", format_tax_rate("f_amt_percent").alias("tax_rate")
    )


def amount_texts(transaction_detail: DataFrame) -> DataFrame:
    return transaction_detail.select(TXN, LINE, "f_to_tax_in", format_amount("f_to_tax_in").alias("amount_text"))
