"""Bookkeeping views of the sales: every receipt line counted once.

The sales table repeats a line's full amounts for each of its channels, payment types and tax
rates, and counts offline lines twice. These views keep the same line rules (which measures a
line reports) but fix the multiplicity:

* :func:`accounting_sales_totals` counts each line once per store and day;
* :func:`prorated_payment_totals` splits each line across its (channel, payment type, payment
  group, tax rate) combinations, so per-payment totals add up to the line totals exactly;
* :func:`sales_reconciliation` explains the way from the receipts' amounts to the sales table's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import MEASURES, MONEY_MEASURES, ReportParams
from tillsight.functions import amount_including_tax, store_number_from_id, transaction_day, use_initial
from tillsight.operators.joins import (
    LINE,
    TXN,
    delivery_channels,
    known_payments,
    line_tax_rates,
    valid_tenders,
)
from tillsight.operators.lines import (
    SALE_COLUMNS,
    SKU_COLUMNS,
    STORE_COLUMNS,
    filter_date_window,
    filter_not_canceled,
    line_measures,
    line_rows,
    listed_stores,
    tag_line_sets,
)
from tillsight.sources import Sources

STORE_DAY_COLUMNS = (
    "store_number", "store_name", "cnt_country_code", "cur_code_currency", "the_date_transaction",
)
# Money is split in units of the source scale (1/10000), so shares add up exactly.
MONEY_UNITS = 10_000


def receipt_lines(src: Sources, params: ReportParams, require_article: bool = False) -> DataFrame:
    """One row per in-scope receipt line with its store, currency and article, and its five
    measures.

    A row loaded more than once is one line. Two different rows that share a transaction id
    and line number are two lines (a key collision, not a correction), so neither is lost.
    The article and currency joins are outer unless ``require_article``: a line without them
    still counts."""
    td = filter_not_canceled(filter_date_window(src.transaction_detail, params.start_date, params.as_of))
    how = "inner" if require_article else "left"
    stores = listed_stores(src.business_unit.select(*STORE_COLUMNS), params.store_numbers)
    # Only the listed stores' lines are shuffled to find repeated rows.
    one_per_line = td.join(stores.select("but_idr_business_unit"), "but_idr_business_unit", "left_semi").distinct()
    return (
        one_per_line.join(stores, "but_idr_business_unit")
        .join(src.currency.select("cur_idr_currency", "cur_code_currency"), "cur_idr_currency", how)
        .join(src.sku.select(*SKU_COLUMNS), "sku_idr_sku", how)
        .select(
            TXN, LINE,
            F.col("but_num_business_unit").alias("store_number"),
            F.col("but_name_business_unit").alias("store_name"),
            "cnt_country_code",
            "cur_code_currency",
            transaction_day("the_date_transaction").alias("the_date_transaction"),
            *line_measures(),
        )
    )


def _totals(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("item_quantity").cast("long").alias("item_quantity"),
        *[F.sum(m).cast("decimal(38,4)").alias(m) for m in MONEY_MEASURES],
    )


def accounting_sales_totals(src: Sources, params: ReportParams) -> DataFrame:
    """Per store (its booked number), day and currency: line count and the five measures, each
    in-scope receipt line counted exactly once."""
    return _totals(receipt_lines(src, params), STORE_DAY_COLUMNS)


def _split(total: Column, parts: Column, index: Column, units: int) -> Column:
    """Share ``index`` (1-based) of ``total`` split into ``parts`` shares of whole units
    (``1/units`` of the total's unit).

    Every share is the floor of the even split; the first ``remainder`` shares get one unit
    more, so the shares always add up to the total, negative totals included. All arithmetic
    is on integers or exact decimals."""
    scaled = (total * F.lit(units)).cast("long")
    remainder = F.pmod(scaled, parts)
    base = ((scaled - remainder).cast("decimal(38,0)") / parts.cast("decimal(38,0)")).cast("long")
    share = base + F.when(index <= remainder, F.lit(1)).otherwise(F.lit(0))
    if units == 1:
        return share
    scale = len(str(units)) - 1
    return share.cast("decimal(38,0)") * F.lit(1 / units).cast(f"decimal({scale + 1},{scale})")


def prorated_payment_totals(src: Sources, params: ReportParams) -> DataFrame:
    """Per store, day, currency, payment type and group: the five measures, each receipt line
    split evenly across its distinct (channel, payment type, payment group, tax rate)
    combinations, and the number of lines with a share in the group.

    Only lines the sales table covers take part (those with an article, a currency, a delivery
    and a payment of known type); each counts once, under its true store."""
    lines = receipt_lines(src, params, require_article=True)
    # Combinations depend on transaction and line number only: they are numbered once for each.
    combos = (
        lines.select(TXN, LINE).distinct()
        .join(delivery_channels(src.delivery_detail), TXN)
        .join(known_payments(src.transaction_tender, src.tender_type), TXN)
        .join(line_tax_rates(src.transaction_tax), [TXN, LINE], "left")
    )
    one_line = Window.partitionBy(TXN, LINE)
    order = [F.col(c).asc_nulls_first() for c in ("mop", "tnt_tender_group", "type_canal", "tax_rate")]
    numbered = combos.select(
        F.col(TXN).alias("_txn"), F.col(LINE).alias("_line"), "mop", "tnt_tender_group",
        F.count(F.lit(1)).over(one_line).alias("_parts"),
        F.row_number().over(one_line.orderBy(*order)).alias("_index"),
        # The first share of a line in its payment group counts the line there.
        F.row_number().over(Window.partitionBy(TXN, LINE, "mop", "tnt_tender_group").orderBy(*order[2:])).alias("_in_group"),
    )
    parts, index = F.col("_parts"), F.col("_index")
    same_line = (F.col(TXN) == F.col("_txn")) & F.col(LINE).eqNullSafe(F.col("_line"))
    shares = lines.join(numbered, same_line).select(
        *STORE_DAY_COLUMNS, "mop", "tnt_tender_group",
        _split(F.col("item_quantity"), parts, index, 1).alias("item_quantity"),
        *[_split(F.col(m), parts, index, MONEY_UNITS).cast("decimal(38,4)").alias(m) for m in MONEY_MEASURES],
        (F.col("_in_group") == 1).cast("long").alias("_line"),
    )
    keys = STORE_DAY_COLUMNS + ("mop", "tnt_tender_group")
    return shares.groupBy(*keys).agg(
        F.sum("_line").alias("line_count"),
        F.sum("item_quantity").cast("long").alias("item_quantity"),
        *[F.sum(m).cast("decimal(38,4)").alias(m) for m in MONEY_MEASURES],
    ).select(*keys, "line_count", *MEASURES)


RECONCILED_BY = ("store_number", "the_date_transaction", "cur_code_currency")


def _received_amounts(src: Sources, params: ReportParams) -> DataFrame:
    """Per in-scope source row, fully equal rows once: its amount, and the same amount negated where a
    missing article, currency, delivery or known payment drops it."""
    td = filter_not_canceled(filter_date_window(src.transaction_detail, params.start_date, params.as_of))
    stores = listed_stores(src.business_unit, params.store_numbers).select("but_idr_business_unit")
    partners = (
        (src.delivery_detail.select(TXN).distinct(), TXN, "_delivery"),
        (valid_tenders(src.transaction_tender, src.tender_type).select(TXN).distinct(), TXN, "_payment"),
        (src.sku.select("sku_idr_sku", "sku_num_sku_r3", "fam_idr_family"), "sku_idr_sku", "_article"),
        (src.currency.select("cur_idr_currency", "cur_code_currency"), "cur_idr_currency", "_currency"),
    )
    rows = td.join(stores, "but_idr_business_unit", "left_semi")
    for partner, key, found in partners:
        rows = rows.join(partner.withColumn(found, F.lit(True)), key, "left")
    # Repeated rows go after the joins: they lie in one partition there.
    amount = F.when(F.col("_article"), amount_including_tax(use_initial())).otherwise(F.col("f_to_tax_in"))
    complete = F.col("_delivery") & F.col("_payment") & F.col("_article") & F.col("_currency")
    return rows.distinct().select(
        store_number_from_id().alias("store_number"),
        transaction_day("the_date_transaction").alias("the_date_transaction"),
        "cur_code_currency",
        amount.alias("received"),
        F.when(complete.isNull(), -amount).alias("dropped"),
    )


def sales_reconciliation(src: Sources, params: ReportParams) -> DataFrame:
    """Per store number, day and currency of the source rows, how their amounts including tax become
    the sales table's: what is received, dropped for a missing partner, merged because two lines
    look alike, repeated for several channels, payments or tax rates, and added again as offline
    lines. The five amounts add up to ``sales_table_amount``."""
    amount, everywhere = F.col("amount_including_tax"), F.col("line_set") == 0
    sales = (
        tag_line_sets(line_rows(src, params)).distinct()
        .groupBy("line_set", *SALE_COLUMNS).agg(F.sum(amount).alias("_repeated"))
        .select(
            *RECONCILED_BY,
            F.when(everywhere, amount).alias("net"),
            F.when(everywhere, F.col("_repeated")).alias("all_channels"),
            F.when(~everywhere, F.col("_repeated")).alias("offline"),
        )
    )
    parts = ("received", "dropped", "net", "all_channels", "offline")
    totals = (
        _received_amounts(src, params).unionByName(sales, allowMissingColumns=True)
        .groupBy(*RECONCILED_BY).agg(*[F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in parts])
    )
    received, dropped, net, all_channels, offline = map(F.col, parts)
    amounts = {
        "received_amount": received,
        "dropped_amount": dropped,
        "merged_amount": net - received - dropped,
        "repeated_amount": all_channels - net,
        "offline_amount": offline,
        "sales_table_amount": all_channels + offline,
    }
    return totals.select(*RECONCILED_BY, *[a.cast("decimal(38,4)").alias(name) for name, a in amounts.items()])
