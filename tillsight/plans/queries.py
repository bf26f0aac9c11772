"""The report's named queries, each a function of a Spark session and a source folder.

Every function loads the sources under ``source_dir``, checks their columns, and returns a
DataFrame; those whose output is a report table also write it (see :mod:`tillsight.plans.reporting`).
Parameters come from :func:`report_params`: the report's fixed store list and start date, and
the run date of the current source extract, each of which a Spark conf key can override.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import ReportParams, apply_recommended_conf
from tillsight.operators import (
    accounting, audit, facts, forecast, joins, line_rules, lines, performance, periods, quality, spine, taxes,
)
from tillsight.plans.reporting import CashReport
from tillsight.sources import Sources, TableStore
from tillsight.sources.tables import read_table, source_path
from tillsight.streaming import incremental

# Run date of the current source extract: its receipts end on this day.
EXTRACT_RUN_DATE = dt.date(2023, 3, 31)
AS_OF_KEY = "tillsight.report.asOf"
START_DATE_KEY = "tillsight.report.startDate"


def report_params(spark: SparkSession, **options) -> ReportParams:
    """Report parameters: defaults, then ``tillsight.report.asOf`` / ``startDate`` from the
    session conf (``asOf=today`` means the session's current date), then ``options``."""
    as_of_text = spark.conf.get(AS_OF_KEY, None)
    start_text = spark.conf.get(START_DATE_KEY, None)
    if as_of_text == "today":
        as_of = None
    elif as_of_text:
        as_of = dt.date.fromisoformat(as_of_text)
    else:
        as_of = EXTRACT_RUN_DATE
    params = ReportParams(as_of=as_of)
    if start_text:
        params = params.with_options(start_date=dt.date.fromisoformat(start_text))
    return params.with_options(**options).resolved(spark)


def _report(spark: SparkSession, source_dir: str, job: str = "", **options) -> CashReport:
    """The report run of one named job. A job that writes tables gets its own workspace
    under the dataset's store, so a frame one job returned stays readable while another job
    rewrites its own tables."""
    params = report_params(spark, **options)
    store = None
    if job:
        store = TableStore.for_dataset(spark, source_dir, params).child(job)
    return CashReport.open(spark, source_dir, params, store)


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    apply_recommended_conf(spark)
    return Sources.load(spark, source_dir)


# Line filters and rules.

def filter_date_window(spark: SparkSession, source_dir: str) -> DataFrame:
    params = report_params(spark)
    td = _sources(spark, source_dir).transaction_detail
    return lines.filter_date_window(td, params.start_date, params.as_of)


def filter_not_canceled(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.filter_not_canceled(_sources(spark, source_dir).transaction_detail)


def listed_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    params = report_params(spark)
    return lines.listed_stores(_sources(spark, source_dir).business_unit, params.store_numbers)


def offline_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return lines.offline_sale_lines(src.transaction_detail, src.business_unit)


# Line sets and the sales table.

def all_channel_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir).all_channel_lines()


def offline_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir).offline_lines()


def union_line_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir).union_line_sets()


def cash_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the sales table; return it as written."""
    return _report(spark, source_dir, "cash_fact").build_cash_fact()


def cash_fact_aligned(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, align_union=True).cash_fact()


def cash_fact_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.cash_fact_by_line(_report(spark, source_dir).cash_fact())


def cash_fact_formatted(spark: SparkSession, source_dir: str) -> DataFrame:
    report = _report(spark, source_dir, "cash_fact_formatted")
    return report.build_cash_fact_formatted(report.build_cash_fact())


def period_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.period_cells(_report(spark, source_dir).cash_fact())


def weekly_store_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.weekly_store_totals(_report(spark, source_dir).cash_fact())


# The grid and the comparison.

def spine_store_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spine.spine_store_channels(_report(spark, source_dir).cash_fact())


def spine_payment_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return spine.spine_payment_types(_report(spark, source_dir).cash_fact())


def spine_universes(spark: SparkSession, source_dir: str) -> DataFrame:
    return spine.spine_universes(_report(spark, source_dir).cash_fact())


def year_to_date_days(spark: SparkSession, source_dir: str) -> DataFrame:
    params = report_params(spark)
    return spine.year_to_date_days(_sources(spark, source_dir).day_calendar, params)


def reporting_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    report = _report(spark, source_dir, "reporting_spine")
    return report.build_reporting_spine(report.build_cash_fact())


def ordered_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    report = _report(spark, source_dir, "ordered_spine")
    return spine.ordered_spine(report.build_cash_fact(), report.sources.day_calendar, report.params)


def _comparison(spark: SparkSession, source_dir: str, job: str, write: bool, **options) -> DataFrame:
    report = _report(spark, source_dir, job, **options)
    cash = report.build_cash_fact()
    grid = report.reporting_spine(cash)
    report.write_reporting_spine(grid)
    if write:
        return report.build_period_comparison(grid, cash)
    return report.period_comparison(grid, facts.daily_cells(cash))


def period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return _comparison(spark, source_dir, "period_comparison", write=True)


def period_comparison_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _comparison(spark, source_dir, "period_comparison_exact", write=False, exact_period_totals=True)


def period_comparison_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _comparison(spark, source_dir, "period_comparison_by_currency", write=False, match_currency=True)


def nonzero_quantity_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.nonzero_quantity_rows(_comparison(spark, source_dir, "nonzero_quantity_rows", write=True))


def active_payment_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    comparison = _comparison(spark, source_dir, "active_payment_preview", write=True)
    return periods.active_payment_preview(comparison, report_params(spark).preview_rows)


def refresh_cash_reporting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the four report tables in order; return each table's row count. The spot-check preview of the new
    comparison is written as a table of its own, ``active_payment_preview``."""
    return _report(spark, source_dir, "refresh_cash_reporting").refresh().row_counts


# Rules one at a time.

def classify_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_rules.channel_of_deliveries(_sources(spark, source_dir).delivery_detail)


def resolve_item_code(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return line_rules.item_codes(src.transaction_detail, src.sku)


def select_initial_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return line_rules.initial_measures(src.transaction_detail, src.sku)


def resolve_amount_including_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return line_rules.amounts_including_tax(src.transaction_detail, src.sku)


def resolve_model_label(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return line_rules.model_labels(src.transaction_detail, src.sku)


def transaction_calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_rules.transaction_calendar_parts(_sources(spark, source_dir).transaction_detail)


def store_number_from_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_rules.store_numbers_from_ids(_sources(spark, source_dir).transaction_detail)


def tax_rate_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_rules.tax_rate_texts(_sources(spark, source_dir).transaction_tax)


def amount_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_rules.amount_texts(_sources(spark, source_dir).transaction_detail)


# The plain joins.

def join_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return joins.join_dimensions(src.transaction_detail, src.sku, src.currency, src.business_unit).select(
        "the_transaction_id", "tdt_num_line", "sku_idr_sku", "sku_num_sku_r3", "fam_idr_family",
        "unv_label", "cur_code_currency", "but_num_business_unit", "but_name_business_unit",
        "cnt_country_code", "but_num_typ_but",
    )


def join_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return joins.join_deliveries(
        src.transaction_detail.select("the_transaction_id", "tdt_num_line"), src.delivery_detail
    ).select("the_transaction_id", "tdt_num_line", "rdt_idr_reallocated_digital_type")


def join_tenders(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return joins.join_tenders(
        src.transaction_detail.select("the_transaction_id", "tdt_num_line"),
        src.transaction_tender,
        src.tender_type,
    ).select("the_transaction_id", "tdt_num_line", "tnt_idr_tender_type", "mop", "tnt_tender_group")


def join_line_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return joins.join_line_tax(
        src.transaction_detail.select("the_transaction_id", "tdt_num_line"), src.transaction_tax
    ).select("the_transaction_id", "tdt_num_line", "txt_tax_name", "f_amt_percent")


# Data quality.

def source_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_column_check(spark, source_dir)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_references(_sources(spark, source_dir))


def malformed_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.malformed_transaction_ids(_sources(spark, source_dir).transaction_detail)


def store_number_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return quality.store_number_mismatch(src.transaction_detail, src.business_unit)


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_source_rows(_sources(spark, source_dir))


def status_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_variants(_sources(spark, source_dir).transaction_detail)


def universe_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.universe_label_variants(_sources(spark, source_dir).sku)


def mistyped_tax_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.mistyped_tax_rates(_sources(spark, source_dir).transaction_tax)


def multi_channel_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return quality.multi_channel_transactions(src.transaction_detail, src.delivery_detail)


def multi_payment_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return quality.multi_payment_transactions(src.transaction_detail, src.transaction_tender, src.tender_type)


def dropped_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the in-scope lines that reach no sales row, in their own table."""
    report = _report(spark, source_dir, "dropped_lines")
    return report.store.replace(quality.dropped_lines(report.sources, report.params), "dropped_lines")


# When the previous report of the current extract ran.
PREVIOUS_RUN = dt.datetime(2023, 3, 1, 6)


def late_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that a full rebuild would move into days the previous report already covered."""
    report = _report(spark, source_dir)
    loads = read_table(spark, source_dir, "receipt_load")
    return quality.late_receipts(report.sources, loads, report.params, PREVIOUS_RUN)


def universe_translations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Universe labels in use that name one universe in several languages."""
    report = _report(spark, source_dir)
    return quality.universe_translations(report.cash_fact(), read_table(spark, source_dir, "universe_mapping"))


def store_data_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days without any receipt from a listed store."""
    return quality.store_data_gaps(_sources(spark, source_dir), report_params(spark))


# Bookkeeping views.

def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the amounts on source receipts become those of the sales table."""
    report = _report(spark, source_dir)
    return accounting.sales_reconciliation(report.sources, report.params)


def year_to_date_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of each store and universe against the comparison days, each sale counted once."""
    report = _report(spark, source_dir)
    mapping = read_table(spark, source_dir, "universe_mapping")
    return performance.year_to_date_performance(report.sources, report.params, mapping)


def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why sales of each store and universe differ from the comparison days: quantities, prices, new and ended articles."""
    report = _report(spark, source_dir)
    mapping = read_table(spark, source_dir, "universe_mapping")
    return performance.sales_change_drivers(report.sources, report.params, mapping)


def tax_declaration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales and tax of each store by tax rate."""
    report = _report(spark, source_dir)
    return taxes.tax_declaration(report.sources, report.params)


def accounting_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    report = _report(spark, source_dir)
    return accounting.accounting_sales_totals(report.sources, report.params)


def prorated_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    report = _report(spark, source_dir)
    return accounting.prorated_payment_totals(report.sources, report.params)


# Planning and audits.

# The first of the days to forecast: the current extract's last four weeks can then be compared with it.
FORECAST_FROM = dt.date(2023, 3, 4)


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected sales of each store for four weeks."""
    report = _report(spark, source_dir)
    return forecast.sales_forecast(report.sources, report.params, FORECAST_FROM)


def serials_sold_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serial numbers sold again without a return in between."""
    return audit.serials_sold_twice(_sources(spark, source_dir).transaction_detail)


def cashier_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canceled, returned and discounted receipts of each cashier beside those of the store's others."""
    report = _report(spark, source_dir)
    return audit.cashier_review(report.sources, report.params)


# Refreshes of the written sales table.

WINDOW_REFRESH_FROM = dt.date(2023, 3, 1)


def cash_fact_window_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the sales table's days from the refresh date to the run date in place."""
    return _report(spark, source_dir, "cash_fact_window_refresh").refresh_window(WINDOW_REFRESH_FROM)


def cash_fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring a stream-maintained sales table up to date with all receipt lines; return it."""
    params = report_params(spark)
    store = TableStore.for_dataset(spark, source_dir, params).child("incremental")
    lines_dir = source_path(source_dir, "transaction_detail") + "*"  # a file or a folder of files
    return incremental.run_incremental_cash_fact(spark, lines_dir, _sources(spark, source_dir), params, store)
