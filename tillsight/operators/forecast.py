"""Expected weekly sales of the stores.

Weekly sales of a store jump with single large receipts, so a mean would follow chance. The candidates are medians
of the latest weeks, over several spans, and the same weeks of last year. Each candidate is tried on every four
weeks of the past year, knowing only what came before them. The one with the smallest total error makes the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import ReportParams
from tillsight.functions import amount_including_tax, transaction_day, use_initial
from tillsight.operators.lines import source_rows
from tillsight.sources import Sources
from tillsight.sources.store import keep

WEEKS_AHEAD = 4
MEDIAN_SPANS = (13, 26, 52, 104)
YEAR = 52


def weekly_sales(src: Sources, params: ReportParams, forecast_from: dt.date) -> DataFrame:
    """(store number, currency, history): sales including tax of each week before ``forecast_from``, the latest first, back to
    the store's first receipt in that currency. Each receipt line counts once."""
    params = params.with_options(as_of=min(params.as_of, forecast_from - dt.timedelta(days=1)))
    rows = source_rows(src, params).distinct()
    days_before = F.date_diff(F.lit(forecast_from), transaction_day("the_date_transaction"))
    store = ("but_num_business_unit", "cur_code_currency")
    weeks = rows.groupBy(*store, F.floor((days_before - 1) / 7).cast("int").alias("week")).agg(
        F.coalesce(F.sum(amount_including_tax(F.col("has_article") & use_initial())), F.lit(0)).cast("double").alias("sales")
    )
    # A store has one entry for each week of the report.
    by_week = weeks.groupBy(*store).agg(F.map_from_entries(F.collect_list(F.struct("week", "sales"))).alias("by_week"))
    every_week = F.sequence(F.lit(0), F.array_max(F.map_keys("by_week")))
    history = F.transform(every_week, lambda week: F.coalesce(F.try_element_at("by_week", week), F.lit(0.0)))
    return by_week.select(*store, history.alias("history"))


def _median(values: Column) -> Column:
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def candidates(history: Column, ahead: Column) -> Column:
    """Every candidate's forecast for the week ``ahead`` (from 1) of the end of ``history``."""
    last_year = F.coalesce(F.get(history, F.lit(YEAR) - ahead), F.lit(0.0))
    return F.array(*[_median(F.slice(history, 1, span)) for span in MEDIAN_SPANS], last_year)


def best_candidate(sales: DataFrame) -> int:
    """The number of the candidate with the smallest total error over the past year; the first if there is no past."""
    known = F.size("history")
    trials = (
        sales.where(known > WEEKS_AHEAD)
        .select("history", F.explode(F.sequence(F.lit(WEEKS_AHEAD), F.least(known - 1, F.lit(YEAR)), F.lit(WEEKS_AHEAD))).alias("cut"))
        .select("history", "cut", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_AHEAD))).alias("ahead"))
    )
    before = F.slice("history", F.col("cut") + 1, F.size("history"))
    actual = F.get("history", F.col("cut") - F.col("ahead"))
    errors = trials.select(actual.alias("actual"), F.posexplode(candidates(before, F.col("ahead"))).alias("number", "expected"))
    totals = errors.groupBy("number").agg(F.sum(F.abs(F.col("actual") - F.col("expected"))).alias("error"))
    best = totals.orderBy("error", "number").first()
    return best["number"] if best else 0


def sales_forecast(src: Sources, params: ReportParams, forecast_from: dt.date) -> DataFrame:
    """(store number, currency, week_start, expected_sales) for the four weeks from ``forecast_from``, from earlier receipts
    only. Stores and currencies without any have no rows."""
    sales = keep(weekly_sales(src, params, forecast_from))
    best = best_candidate(sales)
    weeks = sales.select("*", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_AHEAD))).alias("ahead"))
    return weeks.select(
        "but_num_business_unit", "cur_code_currency",
        F.date_add(F.lit(forecast_from), (F.col("ahead") - 1) * 7).alias("week_start"),
        F.get(candidates(F.col("history"), F.col("ahead")), F.lit(best)).alias("expected_sales"),
    )
