"""Receipt-line filters, the two line sets of the sales table and the sales table itself.

The sales table unites two line sets:

* all-channel lines: every in-scope receipt line, one row per distinct combination of its
  channel, payment type and tax rate;
* offline lines: the till sales and returns of franchise stores, made distinct by their real
  channel, then all labelled INSTORE and added again, with country and store name exchanged
  (the positional union of the historical report; ``align_union`` keeps them in place).

Both sets come from one join pass. Every joined row is tagged with the sets it belongs to
(``explode`` of an arm tag), made distinct per set, relabelled, and summed. All grouping keys
contain the transaction id, the key the join shuffled on, so the distinct and the sum run in
the join's partitions without another shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillsight.config import (
    EXCLUDED_STATUS,
    FRANCHISE_STORE_TYPE,
    INSTORE,
    MEASURES,
    MONEY_MEASURES,
    OFFLINE_DETAIL_TYPES,
    OFFLINE_ORDER_TYPE,
    ReportParams,
)
from tillsight.functions import (
    amount_including_tax,
    calendar_month,
    calendar_year,
    item_code,
    iso_week,
    model_label,
    select_measure,
    store_number_from_id,
    transaction_day,
    use_initial,
)
from tillsight.operators.joins import (
    LINE,
    TXN,
    delivery_channels,
    known_payments,
    line_tax_rates,
    valid_tenders,
)
from tillsight.sources import Sources

# Columns of a line row and of the sales table, in output order.
LINE_COLUMNS: tuple[str, ...] = (
    "year", "month", "week", "the_transaction_id", "cashier_id", "cnt_country_code",
    "store_name", "store_number", "the_date_transaction", "type_canal", "item_code",
    "item_quantity", "sku_ean_num", "mdl_num_model", "model_label", "fam_idr_family",
    "family_label", "unv_num_univers", "unv_label", "tdt_serial_number_rfid",
    "cur_code_currency", "tax_amount", "amount_excluding_tax", "amount_including_tax",
    "discount_amount_including_tax", "tax_rate", "tnt_tender_group", "mop",
)
# The sales table's grouping keys: every line column but the five measures.
CASH_FACT_KEYS: tuple[str, ...] = tuple(c for c in LINE_COLUMNS if c not in MEASURES)
# What is left of a line row without the columns that repeat it: channel, payment and tax rate.
SALE_COLUMNS: tuple[str, ...] = tuple(
    c for c in LINE_COLUMNS if c not in ("type_canal", "mop", "tnt_tender_group", "tax_rate")
)

SKU_COLUMNS = (
    "sku_idr_sku", "sku_num_sku_r3", "sku_ean_num", "mdl_num_model", "mdl_label",
    "fam_idr_family", "family_label", "unv_num_univers", "unv_label",
)
STORE_COLUMNS = (
    "but_idr_business_unit", "but_num_business_unit", "but_num_typ_but",
    "but_name_business_unit", "cnt_country_code",
)


def _day_bounds(column: Column, dtype, start: dt.date, end: dt.date) -> Column:
    """``column`` falls on a calendar date from ``start`` to ``end``, both included.

    For a zone-less timestamp this is a plain range on the raw column, which Parquet can use
    for row-group skipping; other types compare their date."""
    if isinstance(dtype, TimestampNTZType):
        lo = F.lit(start.isoformat()).cast("timestamp_ntz")
        hi = F.lit((end + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        return (column >= lo) & (column < hi)
    return column.cast("date").between(F.lit(start), F.lit(end))


def filter_date_window(lines: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Receipt lines dated from ``start`` to ``as_of``, any time of day on either end."""
    dtype = lines.schema["the_date_transaction"].dataType
    return lines.where(_day_bounds(F.col("the_date_transaction"), dtype, start, as_of))


def filter_not_canceled(lines: DataFrame) -> DataFrame:
    """Receipt lines whose status is known and not exactly the canceled status."""
    return lines.where(F.col("the_transaction_status") != F.lit(EXCLUDED_STATUS))


def listed_stores(business_unit: DataFrame, store_numbers) -> DataFrame:
    """Stores whose number is on the report's list, whatever their type."""
    return business_unit.where(F.col("but_num_business_unit").isin(*store_numbers))


def is_offline_sale() -> Column:
    """A till sale or return of a franchise store with an order date (never null)."""
    return F.coalesce(
        F.col("tdt_date_to_ordered").isNotNull()
        & F.col("tdt_type_detail").isin(*OFFLINE_DETAIL_TYPES)
        & (F.col("the_to_type") == F.lit(OFFLINE_ORDER_TYPE))
        & (F.col("but_num_typ_but") == F.lit(FRANCHISE_STORE_TYPE)),
        F.lit(False),
    )


def offline_sale_lines(transaction_detail: DataFrame, business_unit: DataFrame) -> DataFrame:
    """Receipt lines of offline till sales and returns of franchise stores; no other filter."""
    stores = business_unit.select("but_idr_business_unit", "but_num_typ_but")
    return (
        transaction_detail.join(stores, "but_idr_business_unit")
        .where(is_offline_sale())
        .select(*transaction_detail.columns)
    )


def scoped_lines(src: Sources, params: ReportParams) -> DataFrame:
    """In-scope receipt lines with their store, currency and article attributes.

    The date and status filters reach the Parquet scan; the listed stores (a few rows) join
    first, so every later join sees only the lines of listed stores."""
    td = filter_not_canceled(filter_date_window(src.transaction_detail, params.start_date, params.as_of))
    stores = listed_stores(src.business_unit.select(*STORE_COLUMNS), params.store_numbers)
    currency = src.currency.select("cur_idr_currency", "cur_code_currency")
    return (
        td.join(stores, "but_idr_business_unit")
        .join(currency, "cur_idr_currency")
        .join(src.sku.select(*SKU_COLUMNS), "sku_idr_sku")
    )


def source_rows(src: Sources, params: ReportParams) -> DataFrame:
    """In-scope receipt rows of the listed stores as they arrived, with the store's number and country, the currency and
    what the measures need of the article. Rows without a currency or an article stay; ``has_article`` is null there.

    Rows loaded more than once are still repeated. ``distinct`` drops them, best after further joins."""
    td = filter_not_canceled(filter_date_window(src.transaction_detail, params.start_date, params.as_of))
    stores = listed_stores(src.business_unit, params.store_numbers)
    articles = src.sku.select("sku_idr_sku", "sku_num_sku_r3", "fam_idr_family", F.lit(True).alias("has_article"))
    return (
        td.join(stores.select("but_idr_business_unit", "but_num_business_unit", "cnt_country_code"), "but_idr_business_unit")
        .join(src.currency.select("cur_idr_currency", "cur_code_currency"), "cur_idr_currency", "left")
        .join(articles, "sku_idr_sku", "left")
    )


def line_measures() -> list[Column]:
    """The five measures of a line row, by the rung-up / regularised and unit-price rules."""
    initial = use_initial()
    return [
        select_measure("f_qty_item_initial", "f_qty_item", initial).alias("item_quantity"),
        select_measure("f_amt_tax_initial", "f_amt_tax", initial).alias("tax_amount"),
        select_measure("f_to_tax_ex_initial", "f_to_tax_ex", initial).alias("amount_excluding_tax"),
        amount_including_tax(initial).alias("amount_including_tax"),
        select_measure("f_amt_discount_initial", "f_amt_discount", initial).alias(
            "discount_amount_including_tax"
        ),
    ]


def line_row_columns() -> list[Column]:
    """The 28 output columns of a line row, computed from a joined line."""
    ts = F.col("the_date_transaction")
    qty, tax, ex, inc, disc = line_measures()
    return [
        calendar_year(ts).alias("year"),
        calendar_month(ts).alias("month"),
        iso_week(ts).alias("week"),
        F.col(TXN),
        F.col("the_num_operator").alias("cashier_id"),
        F.col("cnt_country_code"),
        F.col("but_name_business_unit").alias("store_name"),
        store_number_from_id().alias("store_number"),
        transaction_day(ts).alias("the_date_transaction"),
        F.col("type_canal"),
        item_code().alias("item_code"),
        qty,
        F.col("sku_ean_num"),
        F.col("mdl_num_model"),
        model_label().alias("model_label"),
        F.col("fam_idr_family"),
        F.col("family_label"),
        F.col("unv_num_univers"),
        F.col("unv_label"),
        F.col("tdt_serial_number_rfid"),
        F.col("cur_code_currency"),
        tax,
        ex,
        inc,
        disc,
        F.col("tax_rate"),
        F.col("tnt_tender_group"),
        F.col("mop"),
    ]


def joined_lines(src: Sources, params: ReportParams) -> DataFrame:
    """In-scope lines paired with their tax rates (kept when none), channels and known payments.

    All three joins and the later distinct and sum share one partitioning on the transaction id:
    the tax join, on (transaction, line), comes last and accepts it (see the recommended setting
    ``spark.sql.requireAllClusterKeysForCoPartition``)."""
    return (
        scoped_lines(src, params)
        .join(delivery_channels(src.delivery_detail), TXN)
        .join(known_payments(src.transaction_tender, src.tender_type), TXN)
        .join(line_tax_rates(src.transaction_tax), [TXN, LINE], "left")
    )


def line_rows(src: Sources, params: ReportParams) -> DataFrame:
    """One row per joined combination: the 28 line columns and the ``is_offline`` flag."""
    return joined_lines(src, params).select(*line_row_columns(), is_offline_sale().alias("is_offline"))


def sale_lines(src: Sources, params: ReportParams) -> DataFrame:
    """The all-channel lines, each once whatever its channels, payments and tax rates.

    Deliveries and payments only have to exist, so they never multiply the lines."""
    covered = (
        scoped_lines(src, params)
        .join(src.delivery_detail.select(TXN), TXN, "left_semi")
        .join(valid_tenders(src.transaction_tender, src.tender_type).select(TXN), TXN, "left_semi")
    )
    columns = [column for name, column in zip(LINE_COLUMNS, line_row_columns()) if name in SALE_COLUMNS]
    return covered.select(*columns).distinct()


def all_channel_lines(rows: DataFrame) -> DataFrame:
    """Distinct line rows over all channels."""
    return rows.select(*LINE_COLUMNS).distinct()


def offline_lines(rows: DataFrame) -> DataFrame:
    """Offline line rows made distinct by their real channel, then all labelled INSTORE.

    The relabelling comes after the distinct, so a line with deliveries in several channels
    yields up to three equal rows, all kept."""
    distinct = rows.where(F.col("is_offline")).select(*LINE_COLUMNS).distinct()
    return distinct.withColumn("type_canal", F.lit(INSTORE))


def sum_measures(df: DataFrame, keys, *more: Column) -> DataFrame:
    """Sum the five measures per group of ``keys``; money as decimal(38,4). An all-null sum is null. ``more`` are
    further aggregates."""
    return df.groupBy(*keys).agg(
        *more,
        F.sum("item_quantity").cast("long").alias("item_quantity"),
        *[F.sum(m).cast("decimal(38,4)").alias(m) for m in MONEY_MEASURES],
    )


def tag_line_sets(rows: DataFrame) -> DataFrame:
    """Each line row once per line set it belongs to: ``line_set`` 0 (all channels) always, and
    1 (offline) for offline sales. Only the 28 line columns are kept."""
    line_set = F.explode(
        F.when(F.col("is_offline"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    ).alias("line_set")
    return rows.select(line_set, *LINE_COLUMNS)


def relabel_line_sets(tagged: DataFrame, align: bool = False) -> DataFrame:
    """Offline-set rows labelled INSTORE and, unless ``align``, with country and store name
    exchanged; all-channel rows unchanged. The tag is dropped."""
    offline = F.col("line_set") == 1
    swap = offline if not align else F.lit(False)
    return tagged.select(
        *[
            F.when(offline, F.lit(INSTORE)).otherwise(F.col(c)).alias(c) if c == "type_canal"
            else F.when(swap, F.col("store_name")).otherwise(F.col(c)).alias(c) if c == "cnt_country_code"
            else F.when(swap, F.col("cnt_country_code")).otherwise(F.col(c)).alias(c) if c == "store_name"
            else F.col(c)
            for c in LINE_COLUMNS
        ]
    )


def union_line_sets(rows: DataFrame, align: bool = False) -> DataFrame:
    """Bag union of the two distinct line sets, from one pass over the line rows; offline rows are
    labelled INSTORE, with country and store name exchanged unless ``align``."""
    return relabel_line_sets(tag_line_sets(rows).distinct(), align)


def cash_fact(rows: DataFrame, align: bool = False) -> DataFrame:
    """The sales table from line rows in one pass.

    Rows are tagged with their line sets, made distinct per set, relabelled (offline rows
    INSTORE, swapped unless ``align``), and the measures are summed over the 23 other columns.
    Nulls group together."""
    return sum_measures(union_line_sets(rows, align), CASH_FACT_KEYS).select(*LINE_COLUMNS)
