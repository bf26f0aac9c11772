"""The sales forecast uses earlier receipts only, and on the extract errs less than last year's weeks repeated."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import add_transaction, fresh, to_sources
from tillsight.config import ReportParams
from tillsight.operators import forecast
from tillsight.plans import queries
from tillsight.sources import Sources

PARAMS = ReportParams(as_of=dt.date(2022, 12, 31))
START = dt.date(2022, 6, 4)


def expected(src):
    return {(r.week_start, r.cur_code_currency): r.expected_sales for r in forecast.sales_forecast(src, PARAMS, START).collect()}


def test_steady_sales_go_on_and_later_receipts_change_nothing(spark):
    rows = fresh()
    rows["transaction_detail"] = []
    for week in range(1, 31):
        day = dt.datetime(2022, 6, 4, 12) - dt.timedelta(days=7 * week)
        add_transaction(rows, f"7-787-{week}", when=day, f_to_tax_in=Decimal(5000 if week == 9 else 24))
    before = expected(to_sources(spark, rows))
    assert before == {(START + dt.timedelta(days=7 * i), "EUR"): 24.0 for i in range(4)}
    add_transaction(rows, "7-787-99", when=dt.datetime(2022, 6, 4), cur_idr_currency=2, f_to_tax_in=Decimal(900))
    assert expected(to_sources(spark, rows)) == before


def test_sales_that_follow_the_year_are_forecast_from_last_year(spark):
    """Sales differ from week to week but repeat after 52 weeks."""
    history = [float((week % 52) ** 2 % 97) for week in range(110)]
    sales = spark.createDataFrame([(787, "EUR", history)], "but_num_business_unit long, cur_code_currency string, history array<double>")
    assert forecast.best_candidate(sales) == len(forecast.MEDIAN_SPANS)


def test_no_receipts_give_no_forecast(spark):
    rows = fresh()
    rows["transaction_detail"] = []
    assert expected(to_sources(spark, rows)) == {}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_error_is_below_that_of_repeating_last_year(spark, data_dir, dataset):
    source_dir = f"{data_dir}/{dataset}"
    src, params = Sources.load(spark, source_dir), queries.report_params(spark)
    end = queries.FORECAST_FROM + dt.timedelta(days=28)
    key = ("but_num_business_unit", "cur_code_currency")
    sales = {tuple(r[k] for k in key): r.history for r in forecast.weekly_sales(src, params, end).collect()}
    error = repeated = 0.0
    made = queries.sales_forecast(spark, source_dir).collect()
    for row in made:
        history = sales[tuple(row[k] for k in key)]
        week = (end - row.week_start).days // 7 - 1
        actual = history[week]
        error += abs(row.expected_sales - actual)
        repeated += abs((history[week + 52] if week + 52 < len(history) else 0.0) - actual)
    assert made and error <= repeated
