"""Till audits: articles sold twice, and cashiers beside their colleagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import EXCLUDED_STATUS, ReportParams
from tillsight.functions import select_measure, transaction_day, use_initial
from tillsight.operators.joins import LINE, TXN
from tillsight.operators.lines import filter_date_window, filter_not_canceled, listed_stores
from tillsight.sources import Sources

SERIAL = "tdt_serial_number_rfid"
SALE, RETURN = "sale", "return"


def serials_sold_twice(transaction_detail: DataFrame) -> DataFrame:
    """Sales of a serial number whose last event before was a sale too, with that earlier sale.

    A serial number's events are its sales and returns in order of time, receipt and line. They are compared day by
    day, and each day's first event with the last one of the day before it, so that a serial number which stands on
    very many lines (a placeholder, say) is spread over its days."""
    events = (
        filter_not_canceled(transaction_detail)
        .where(F.col("tdt_type_detail").isin(SALE, RETURN) & F.col(SERIAL).rlike(r"(?U)\S"))
        .select(SERIAL, F.struct("the_date_transaction", TXN, LINE, "tdt_type_detail").alias("event"))
        .distinct()
        .withColumn("day", transaction_day("event.the_date_transaction"))
    )
    within = events.select(
        SERIAL, "event", F.lag("event").over(Window.partitionBy(SERIAL, "day").orderBy("event")).alias("previous")
    )
    days = events.groupBy(SERIAL, "day").agg(F.min("event").alias("event"), F.max("event").alias("last"))
    across = days.select(SERIAL, "event", F.lag("last").over(Window.partitionBy(SERIAL).orderBy("day")).alias("previous"))
    pairs = within.unionByName(across).where(
        (F.col("event.tdt_type_detail") == SALE) & (F.col("previous.tdt_type_detail") == SALE)
    )
    return pairs.select(
        SERIAL, f"event.{TXN}", f"event.{LINE}", "event.the_date_transaction",
        F.col(f"previous.{TXN}").alias("previous_transaction_id"),
        F.col(f"previous.{LINE}").alias("previous_num_line"),
        F.col("previous.the_date_transaction").alias("previous_date_transaction"),
    )


REVIEWED = ("canceled_receipts", "return_receipts", "discount_receipts")


def cashier_review(src: Sources, params: ReportParams) -> DataFrame:
    """Per store and cashier: the receipts, those with a canceled, returned or discounted line, and how many of each
    the share of the store's other cashiers would lead one to expect (null without other cashiers).

    Lines of any status count. Lines without a known cashier form one more cashier."""
    stores = listed_stores(src.business_unit, params.store_numbers).select("but_idr_business_unit", "but_num_business_unit")
    articles = src.sku.select("sku_idr_sku", "sku_num_sku_r3", F.lit(True).alias("has_article"))
    rows = (
        filter_date_window(src.transaction_detail, params.start_date, params.as_of)
        .join(stores, "but_idr_business_unit").join(articles, "sku_idr_sku", "left")
    )
    discount = select_measure("f_amt_discount_initial", "f_amt_discount", F.col("has_article") & use_initial())
    marks = (F.col("the_transaction_status") == EXCLUDED_STATUS, F.col("tdt_type_detail") == RETURN, discount != 0)
    cashier = ("but_num_business_unit", F.col("the_num_operator").alias("cashier_id"))
    receipts = rows.groupBy(*cashier, TXN).agg(
        *[F.max(F.coalesce(mark, F.lit(False)).cast("long")).alias(name) for name, mark in zip(REVIEWED, marks)]
    )
    cashiers = receipts.groupBy("but_num_business_unit", "cashier_id").agg(
        F.count(F.lit(1)).alias("receipts"), *[F.sum(name).alias(name) for name in REVIEWED]
    )
    # One row for each cashier is left, so a store's rows are few.
    store = Window.partitionBy("but_num_business_unit")
    of_others = lambda name: F.sum(name).over(store) - F.col(name)
    counted = cashiers.select("*", of_others("receipts").alias("others"), *[of_others(n).alias(f"other_{n}") for n in REVIEWED])
    expected = [
        F.when(F.col("others") > 0, F.col("receipts") * (F.col(f"other_{n}") / F.col("others"))).alias(f"expected_{n}")
        for n in REVIEWED
    ]
    return counted.select("but_num_business_unit", "cashier_id", "receipts", *REVIEWED, *expected)
