"""Data-quality reports on the sources: what the sales build would silently drop or misread.

Each report is one Spark job over the full sources. Counts use joins and aggregates with
map-side partial aggregation, so repeated rows and hot keys are collapsed before any shuffle.
"""

from __future__ import annotations

import concurrent.futures
import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import EXCLUDED_STATUS, ReportParams
from tillsight.functions import format_tax_rate, store_number_from_id, transaction_day
from tillsight.operators.joins import LINE, TXN, delivery_channels, known_payments, valid_tenders
from tillsight.operators.lines import filter_date_window, filter_not_canceled, listed_stores, scoped_lines
from tillsight.sources import SOURCE_TABLES, Sources, missing_columns, read_table

# A well-formed receipt id: three runs of ASCII digits joined by single '-' characters.
WELL_FORMED_ID = r"^[0-9]+-[0-9]+-[0-9]+\z"


def source_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: its row count and the required columns it lacks (',' joined, '' if none).

    Schemas are read from file footers, the nine tables concurrently; the nine row counts run
    as one job."""
    def read_or_absent(name: str) -> DataFrame:
        try:
            return read_table(spark, source_dir, name)
        except AnalysisException:
            # An absent source has no rows and lacks every required column.
            return spark.range(0).select(F.lit(None).alias("_absent"))

    with concurrent.futures.ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        frames = dict(zip(SOURCE_TABLES, pool.map(read_or_absent, SOURCE_TABLES)))
    parts = []
    for name, df in frames.items():
        missing = ",".join(missing_columns(df, name))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(missing).alias("missing_columns")
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _orphans(name: str, left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key finds no row of ``right`` (a null key never finds one)."""
    return (
        left.join(right, keys, "left_anti")
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(name).alias("check_name"), "orphan_rows")
    )


def orphan_references(src: Sources) -> DataFrame:
    """For each reference the build follows, the number of rows whose partner is missing."""
    td = src.transaction_detail
    def ids(df: DataFrame) -> DataFrame:
        return df.select(TXN).distinct()

    known_tender_ids = ids(valid_tenders(src.transaction_tender, src.tender_type))
    checks = [
        ("detail_delivery", td.select(TXN), ids(src.delivery_detail), [TXN]),
        ("detail_tender", td.select(TXN), known_tender_ids, [TXN]),
        ("delivery_detail", src.delivery_detail.select(TXN), ids(td), [TXN]),
        ("tender_type", src.transaction_tender.select("tnt_idr_tender_type"),
         src.tender_type.select("tnt_idr_tender_type"), ["tnt_idr_tender_type"]),
        ("tax_line", src.transaction_tax.select(TXN, F.col("ttx_num_line").alias(LINE)),
         td.select(TXN, LINE).distinct(), [TXN, LINE]),
    ]
    result = _dimension_orphans(src)
    for check in checks:
        result = result.unionByName(_orphans(*check))
    return result


def _dimension_orphans(src: Sources) -> DataFrame:
    """The checks of the receipt lines' three dimension keys, in one pass over the lines."""
    lines, counts = src.transaction_detail, []
    for name, dimension, key in (
        ("detail_sku", src.sku, "sku_idr_sku"),
        ("detail_currency", src.currency, "cur_idr_currency"),
        ("detail_business_unit", src.business_unit, "but_idr_business_unit"),
    ):
        known = dimension.select(key).distinct().withColumn(f"_has_{name}", F.lit(True))
        lines = lines.join(known, key, "left")
        counts.append(F.struct(F.lit(name).alias("check_name"), F.count_if(F.isnull(f"_has_{name}")).alias("orphan_rows")))
    return lines.agg(F.array(*counts).alias("checks")).select(F.inline("checks"))


def malformed_transaction_ids(transaction_detail: DataFrame) -> DataFrame:
    """Distinct receipt ids not shaped PREFIX-STORE-SEQUENCE, with their number of rows."""
    return (
        transaction_detail.where(~F.col(TXN).rlike(WELL_FORMED_ID))
        .groupBy(TXN)
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def store_number_mismatch(transaction_detail: DataFrame, business_unit: DataFrame) -> DataFrame:
    """Receipts whose id names another store number than the store the line is booked to."""
    stores = business_unit.select("but_idr_business_unit", "but_num_business_unit")
    return (
        transaction_detail.join(stores, "but_idr_business_unit")
        .select(TXN, store_number_from_id().alias("store_number"), "but_num_business_unit")
        .where(F.col("store_number") != F.col("but_num_business_unit").cast("string"))
        .distinct()
    )


def duplicate_source_rows(src: Sources) -> DataFrame:
    """Per source: rows, distinct rows (nulls equal, text exact) and the extra copies.

    Copies are counted by grouping on all columns; partial aggregation collapses copies in
    each task first, so even a row repeated a huge number of times costs one row per task."""
    result = None
    for name, df in src.items():
        part = (
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("_copies"))
            .agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            )
            .select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
        result = part if result is None else result.unionByName(part)
    return result


def dropped_lines(src: Sources, params: ReportParams) -> DataFrame:
    """In-scope receipt lines that reach no sales row, flagged by the partners they lack.

    A line is a distinct (transaction, line number) of rows that match a listed store and pass
    the date and status filters. It reaches the sales table only if one of its rows has both an
    article and a currency, and its transaction has a delivery and a payment of known type."""
    td = filter_not_canceled(filter_date_window(src.transaction_detail, params.start_date, params.as_of))
    stores = listed_stores(src.business_unit, params.store_numbers).select("but_idr_business_unit")
    articles = src.sku.select("sku_idr_sku", F.lit(True).alias("_sku"))
    currencies = src.currency.select("cur_idr_currency", F.lit(True).alias("_cur"))
    per_row = (
        td.join(stores, "but_idr_business_unit")
        .join(articles, "sku_idr_sku", "left")
        .join(currencies, "cur_idr_currency", "left")
        .select(
            TXN, LINE,
            F.col("_sku").isNotNull().alias("_sku"),
            F.col("_cur").isNotNull().alias("_cur"),
        )
    )
    per_line = per_row.groupBy(TXN, LINE).agg(
        F.max("_sku").alias("_any_sku"),
        F.max("_cur").alias("_any_cur"),
        F.max(F.col("_sku") & F.col("_cur")).alias("_any_both"),
    )
    deliveries = src.delivery_detail.select(TXN).distinct().withColumn("_delivery", F.lit(True))
    tenders = (
        valid_tenders(src.transaction_tender, src.tender_type)
        .select(TXN).distinct().withColumn("_tender", F.lit(True))
    )
    flagged = per_line.join(deliveries, TXN, "left").join(tenders, TXN, "left").select(
        TXN, LINE, "_any_both",
        (~F.col("_any_sku")).alias("no_sku"),
        (~F.col("_any_cur")).alias("no_currency"),
        F.col("_delivery").isNull().alias("no_delivery"),
        F.col("_tender").isNull().alias("no_tender"),
    )
    reaches = F.col("_any_both") & ~F.col("no_delivery") & ~F.col("no_tender")
    return flagged.where(~reaches).drop("_any_both")


# Letters with accents as they appear in the sources' labels, and the plain letters they fold
# to, position by position.
ACCENTED = "àâäáãåçéèêëíìîïñóòôöõúùûüýÿÀÂÄÁÃÅÇÉÈÊËÍÌÎÏÑÓÒÔÖÕÚÙÛÜÝ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyyAAAAAACEEEEIIIINOOOOOUUUUY"


def fold_text(column: str):
    """Lower-case, without accents and surrounding blanks: how a person reads the label."""
    return F.lower(F.trim(F.translate(F.col(column), ACCENTED, PLAIN)))


def _colliding_variants(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Distinct values of ``column`` that fold to the same text as another distinct value, with
    the folded text and their number of rows. Nulls are not a variant of anything."""
    per_value = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .withColumn("folded", fold_text(column))
    )
    colliding = per_value.groupBy("folded").agg(F.count(F.lit(1)).alias("_variants")).where("_variants > 1")
    return per_value.join(colliding.select("folded"), "folded").select(column, "folded", count_name)


def status_variants(transaction_detail: DataFrame) -> DataFrame:
    """Receipt statuses written in more than one way ('canceled' / 'CANCELED', 'finished' /
    'finished '), with their line counts and whether the report's exact status filter keeps
    them: a variant of 'canceled' is kept, so its lines are reported as sales."""
    variants = _colliding_variants(transaction_detail, "the_transaction_status", "line_count")
    return variants.withColumn("kept_by_report", F.col("the_transaction_status") != F.lit(EXCLUDED_STATUS))


def universe_label_variants(sku: DataFrame) -> DataFrame:
    """Universe labels that differ only by case, accents or surrounding blanks. Each variant is
    a separate member of the reporting grid, so one universe shows as several."""
    return _colliding_variants(sku, "unv_label", "article_count")


def mistyped_tax_rates(taxes: DataFrame) -> DataFrame:
    """Tax rows whose rate is negative or 100 and above, with the text that keys the sales
    table (rates of 100 and above all read '##.##')."""
    rate = F.col("f_amt_percent")
    return taxes.where((rate < 0) | (rate >= 100)).select(
        TXN, "ttx_num_line", "txt_tax_name", "f_amt_percent", format_tax_rate("f_amt_percent").alias("tax_rate")
    )


def multi_channel_transactions(transaction_detail: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Transactions whose delivery rows give more than one channel (a code without a channel
    counts as one, null), with the channels and the receipt's line rows: each of those lines
    appears in the sales table once per channel, with its full amounts.

    The channel list of a transaction is built from its distinct channels, so it holds at most
    three values whatever the number of delivery rows."""
    channels = delivery_channels(deliveries).groupBy(TXN).agg(
        F.count(F.lit(1)).alias("channel_count"),
        F.array_sort(F.collect_list(F.coalesce(F.col("type_canal"), F.lit("")))).alias("channels"),
    ).where(F.col("channel_count") > 1)
    lines_per_txn = transaction_detail.groupBy(TXN).agg(F.count(F.lit(1)).alias("line_count"))
    return channels.join(lines_per_txn, TXN).select(
        TXN, "channel_count", F.array_join("channels", ",").alias("channels"), "line_count"
    )


def multi_payment_transactions(
    transaction_detail: DataFrame, tenders: DataFrame, tender_types: DataFrame
) -> DataFrame:
    """Transactions paid with more than one known payment type (and group), with the payment
    types and the receipt's line rows: each of those lines appears in the sales table once per
    payment type, with its full amounts.

    The list is built from distinct (payment type, group) pairs, so it is bounded by the
    number of payment types, whatever the number of payment rows."""
    payments = known_payments(tenders, tender_types).groupBy(TXN).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.array_sort(F.collect_list(F.coalesce(F.col("mop"), F.lit("")))).alias("mops"),
    ).where(F.col("payment_count") > 1)
    lines_per_txn = transaction_detail.groupBy(TXN).agg(F.count(F.lit(1)).alias("line_count"))
    return payments.join(lines_per_txn, TXN).select(
        TXN, "payment_count", F.array_join("mops", ",").alias("mops"), "line_count"
    )


def late_receipts(src: Sources, loads: DataFrame, params: ReportParams, previous_run: dt.datetime) -> DataFrame:
    """Reportable receipt lines dated before the previous report's day but first loaded after that
    report ran: a full rebuild changes days it had already reported.

    ``loads`` (the_transaction_id, loaded_at) may list a receipt several times; the earliest load
    counts, and a receipt without a known load time is not late."""
    day = F.col("the_date_transaction").cast("date")
    first = loads.groupBy(TXN).agg(F.min("loaded_at").alias("first_loaded_at"))
    first = first.where(F.col("first_loaded_at") >= F.lit(previous_run.isoformat(sep=" ")).cast("timestamp_ntz"))
    return (
        scoped_lines(src, params)
        .where(day < F.lit(previous_run.date()))
        .join(first, TXN)
        .join(src.delivery_detail.select(TXN), TXN, "left_semi")
        .join(valid_tenders(src.transaction_tender, src.tender_type).select(TXN), TXN, "left_semi")
        .select(
            TXN, LINE, day.alias("the_date_transaction"), "but_num_business_unit", "first_loaded_at",
            F.datediff(F.col("first_loaded_at").cast("date"), day).alias("days_late"),
        )
        .distinct()
    )


def store_data_gaps(src: Sources, params: ReportParams) -> DataFrame:
    """Longest runs of days, from the start date to the run date, on which a listed store number has
    no receipt line of any status. The reporting grid shows them as days without sales.

    The days just outside the window stand for days with data, so a store without any has one gap."""
    stores = listed_stores(src.business_unit, params.store_numbers).select("but_idr_business_unit", "but_num_business_unit")
    lines = filter_date_window(src.transaction_detail, params.start_date, params.as_of)
    seen = lines.join(stores, "but_idr_business_unit").select(
        "but_num_business_unit", transaction_day("the_date_transaction").alias("day")
    )
    numbers = F.array(*[F.lit(n).cast("long") for n in sorted(set(params.store_numbers))])
    one = dt.timedelta(days=1)
    ends = F.array(F.lit(params.start_date - one), F.lit(params.as_of + one))
    outside = src.transaction_detail.sparkSession.range(1).select(F.explode(numbers).alias("but_num_business_unit"))
    outside = outside.select("but_num_business_unit", F.explode(ends).alias("day"))
    before = F.lag("day").over(Window.partitionBy("but_num_business_unit").orderBy("day"))
    return (
        outside.unionByName(seen).distinct().withColumn("before", before)
        .select(
            "but_num_business_unit",
            F.date_add("before", 1).alias("first_day"),
            F.date_sub("day", 1).alias("last_day"),
            (F.datediff("day", "before") - 1).alias("day_count"),
        )
        .where("day_count > 0")
    )


def universe_translations(cash_fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """Universe labels of the sales table that name the same universe as another label in use, with
    their sales rows. ``mapping`` (unv_label, canonical_universe) is applied once; a label without
    a canonical universe is its own."""
    labels = cash_fact.where("unv_label IS NOT NULL").groupBy("unv_label").agg(F.count(F.lit(1)).alias("sales_rows"))
    named = labels.join(mapping.select("unv_label", "canonical_universe").distinct(), "unv_label", "left").select(
        F.coalesce("canonical_universe", "unv_label").alias("canonical_universe"), "unv_label", "sales_rows"
    )
    others = F.count(F.lit(1)).over(Window.partitionBy("canonical_universe"))
    return named.withColumn("_labels", others).where("_labels > 1").drop("_labels")
