"""Hand-worked cases: one receipt line, changed one way at a time, with the expected outputs."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import add_transaction, fresh, line, to_sources
from tillsight.config import ReportParams
from tillsight.operators import facts, lines, periods, spine

AS_OF = dt.date(2022, 1, 3)
PARAMS = ReportParams(as_of=AS_OF)


def build(spark, rows, params=PARAMS):
    src = to_sources(spark, rows)
    cash = lines.cash_fact(lines.line_rows(src, params), params.align_union).cache()
    grid = spine.reporting_spine(cash, src.day_calendar, params).cache()
    comparison = periods.period_comparison(grid, facts.daily_cells(cash), src.day_calendar, params).cache()
    return cash, grid, comparison


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_base_case(spark):
    cash, grid, comparison = build(spark, fresh())
    facts_rows = cash.collect()
    assert len(facts_rows) == 1
    row = facts_rows[0]
    assert (row.type_canal, row.week, row.store_number, row.tax_rate) == ("INSTORE", 1, "787", " 20.00")
    assert (row.item_quantity, row.amount_including_tax) == (2, Decimal(24))
    assert grid.count() == 6
    assert comparison.count() == 6
    assert sorted(r.item_quantity_n for r in comparison.collect()) == [0, 0, 0, 0, 0, 2]
    assert [r.mop for r in periods.active_payment_preview(comparison, 1000).collect()] == ["cash"]


def test_offline_line_counts_twice_with_swapped_labels(spark):
    rows = fresh()
    rows["transaction_detail"] = [line(the_to_type="offline")]
    cash, grid, _ = build(spark, rows)
    got = rows_of(cash, "cnt_country_code", "store_name", "type_canal", "item_quantity")
    assert got == [("FR", "Lyon", "INSTORE", 2), ("Lyon", "FR", "INSTORE", 2)]
    assert grid.count() == 12


def test_offline_line_in_two_channels(spark):
    rows = fresh()
    rows["transaction_detail"] = [line(the_to_type="offline")]
    rows["delivery_detail"].append({"the_transaction_id": "7-787-1", "rdt_idr_reallocated_digital_type": 1})
    cash, _, _ = build(spark, rows)
    got = rows_of(cash, "cnt_country_code", "type_canal", "item_quantity")
    assert got == [("FR", "INSTORE", 2), ("FR", "OUTSTORE", 2), ("Lyon", "INSTORE", 4)]


@pytest.mark.parametrize("table", ["delivery_detail", "transaction_tender"])
def test_missing_delivery_or_tender_empties_everything(spark, table):
    rows = fresh()
    rows[table] = []
    cash, grid, comparison = build(spark, rows)
    assert (cash.count(), grid.count(), comparison.count()) == (0, 0, 0)


def test_second_payment_repeats_full_amounts(spark):
    rows = fresh()
    rows["transaction_tender"].append({"the_transaction_id": "7-787-1", "tnt_idr_tender_type": 1})
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "mop", "amount_including_tax") == [("cash", Decimal(24)), ("debit", Decimal(24))]
    formatted = facts.cash_fact_formatted(cash).collect()
    assert [r.amount_including_tax for r in formatted] == ["          48.000"]


def test_identical_second_line_counts_once(spark):
    rows = fresh()
    rows["transaction_detail"].append(line(num=2))
    rows["transaction_tax"].append({"the_transaction_id": "7-787-1", "ttx_num_line": 2,
                                    "txt_tax_name": "VAT", "f_amt_percent": Decimal(20)})
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "item_quantity") == [(2,)]


def test_second_line_with_other_quantity_adds_up(spark):
    rows = fresh()
    rows["transaction_detail"].append(line(num=2, qty=1))
    rows["transaction_tax"].append({"the_transaction_id": "7-787-1", "ttx_num_line": 2,
                                    "txt_tax_name": "VAT", "f_amt_percent": Decimal(20)})
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "item_quantity", "amount_including_tax") == [(3, Decimal(48))]


@pytest.mark.parametrize("name", ["DKT:DEEE", None])
def test_excluded_tax_keeps_line_with_null_rate(spark, name):
    rows = fresh()
    rows["transaction_tax"][0]["txt_tax_name"] = name
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "tax_rate", "item_quantity") == [(None, 2)]


def test_two_tax_rates_give_two_rows(spark):
    rows = fresh()
    rows["transaction_tax"].append({"the_transaction_id": "7-787-1", "ttx_num_line": 1,
                                    "txt_tax_name": "VAT", "f_amt_percent": Decimal("5.5")})
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "tax_rate", "item_quantity") == [("  5.50", 2), (" 20.00", 2)]


def test_service_item(spark):
    rows = fresh()
    rows["transaction_detail"] = [line(tdt_item_id=4000000004)]
    cash, _, _ = build(spark, rows)
    got = rows_of(cash, "item_code", "model_label", "item_quantity", "amount_including_tax")
    assert got == [(4000000004, "Livraison a domicile", 3, Decimal(36))]


@pytest.mark.parametrize("item_id, expected", [(42, (0, 3, Decimal(36))), (1000000001, (0, 2, Decimal(24)))])
def test_unknown_article_number(spark, item_id, expected):
    rows = fresh()
    rows["sku"][0]["sku_num_sku_r3"] = 0
    rows["transaction_detail"] = [line(tdt_item_id=item_id)]
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "item_code", "item_quantity", "amount_including_tax") == [expected]


def test_unit_price_family(spark):
    rows = fresh()
    rows["sku"][0]["fam_idr_family"] = 3398
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "amount_including_tax", "amount_excluding_tax") == [(Decimal(12), Decimal(20))]


def test_unknown_channel_never_matches_grid(spark):
    rows = fresh()
    rows["delivery_detail"][0]["rdt_idr_reallocated_digital_type"] = 11
    cash, _, comparison = build(spark, rows)
    assert rows_of(cash, "type_canal") == [(None,)]
    assert comparison.count() == 6
    assert all(r.item_quantity_n == 0 and r.amount_including_tax_n == 0 for r in comparison.collect())


@pytest.mark.parametrize("status", ["canceled", None])
def test_canceled_or_unknown_status_empties_everything(spark, status):
    rows = fresh()
    rows["transaction_detail"] = [line(the_transaction_status=status)]
    cash, grid, comparison = build(spark, rows)
    assert (cash.count(), grid.count(), comparison.count()) == (0, 0, 0)


def test_day_and_comparison_day_scale_each_other(spark):
    rows = fresh()
    for i in range(3):
        add_transaction(rows, f"7-787-{10 + i}", when=dt.datetime(2021, 1, 4, 10), qty=1)
    _, _, comparison = build(spark, rows)
    hit = [r for r in comparison.collect() if r.item_quantity_n]
    assert [(r.item_quantity_n, r.item_quantity_n_1) for r in hit] == [(6, 3)]
    cash, grid, _ = build(spark, rows)
    calendar = to_sources(spark, rows).day_calendar
    exact = periods.period_comparison(grid, facts.daily_cells(cash), calendar, PARAMS.with_options(exact_period_totals=True)).collect()
    assert [(r.item_quantity_n, r.item_quantity_n_1) for r in exact if r.item_quantity_n] == [(2, 3)]


def test_second_currency_sees_mixed_totals(spark):
    rows = fresh()
    add_transaction(rows, "7-787-2", qty=1, cur_idr_currency=2)
    _, grid, comparison = build(spark, rows)
    assert grid.count() == 12
    hit = rows_of(comparison.where("item_quantity_n <> 0"), "cur_code_currency", "item_quantity_n")
    assert hit == [("CHF", 3), ("EUR", 3)]
    calendar = to_sources(spark, rows).day_calendar
    by_currency = periods.period_comparison(
        grid, facts.daily_cells(build(spark, rows)[0]), calendar, PARAMS.with_options(match_currency=True)
    )
    assert rows_of(by_currency.where("item_quantity_n <> 0"), "cur_code_currency", "item_quantity_n") == [
        ("CHF", 1), ("EUR", 2)
    ]


def test_new_year_day_keeps_calendar_year_with_iso_week(spark):
    rows = fresh()
    rows["transaction_detail"] = [line(when=dt.datetime(2022, 1, 1, 10))]
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "year", "month", "week") == [(2022, 1, 52)]


def test_return_cancels_the_day(spark):
    rows = fresh()
    add_transaction(rows, "7-787-2", qty=-2, tdt_type_detail="return")
    _, _, comparison = build(spark, rows)
    assert all(r.item_quantity_n == 0 for r in comparison.collect())
    assert periods.active_payment_preview(comparison, 1000).count() == 0


def test_store_number_comes_from_the_receipt_id(spark):
    rows = fresh()
    rows["transaction_detail"] = [line(txn="7-999-1")]
    for t in ("delivery_detail", "transaction_tender", "transaction_tax"):
        rows[t][0]["the_transaction_id"] = "7-999-1"
    cash, _, _ = build(spark, rows)
    assert rows_of(cash, "store_number") == [("999",)]


def test_aligned_union_merges_offline_copies(spark):
    rows = fresh()
    rows["transaction_detail"] = [line(the_to_type="offline")]
    params = PARAMS.with_options(align_union=True)
    cash, _, _ = build(spark, rows, params)
    assert rows_of(cash, "cnt_country_code", "store_name", "item_quantity") == [("FR", "Lyon", 4)]
