"""Small made-up sources with the rows each operator must return, worked out by hand."""

import datetime as dt
from decimal import Decimal

from tests.builders import add_transaction, fresh, line, to_sources
from tillsight.config import ReportParams
from tillsight.operators import accounting, audit, facts, joins, line_rules, lines, performance, quality, taxes

PARAMS = ReportParams(as_of=dt.date(2022, 1, 3))
TXN = "7-787-1"


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def payment(txn, kind):
    return {"the_transaction_id": txn, "tnt_idr_tender_type": kind}


def delivery(txn, code):
    return {"the_transaction_id": txn, "rdt_idr_reallocated_digital_type": code}


def test_joins_pair_lines_with_their_partners_only(spark):
    rows = fresh()
    rows["transaction_detail"] += [line(num=2, cur_idr_currency=99), line(txn="7-787-2", num=1)]
    rows["delivery_detail"] += [delivery(TXN, 1), delivery("other", 1)]
    rows["transaction_tender"] += [payment(TXN, 9), payment("7-787-2", 1)]
    rows["transaction_tax"].append({**rows["transaction_tax"][0], "txt_tax_name": "DKT:DEEE"})
    src = to_sources(spark, rows)
    td = src.transaction_detail
    found = joins.join_dimensions(td, src.sku, src.currency, src.business_unit)
    assert values(found, "the_transaction_id", "tdt_num_line") == [(TXN, 1), ("7-787-2", 1)]
    found = joins.join_deliveries(td, src.delivery_detail)
    assert values(found, "tdt_num_line", "rdt_idr_reallocated_digital_type") == [(1, 0), (1, 1), (2, 0), (2, 1)]
    found = joins.join_tenders(td, src.transaction_tender, src.tender_type)
    assert values(found, "the_transaction_id", "tdt_num_line", "mop") == [
        (TXN, 1, "cash"), (TXN, 2, "cash"), ("7-787-2", 1, "debit")
    ]
    found = joins.join_line_tax(td, src.transaction_tax)
    assert values(found, "the_transaction_id", "tdt_num_line", "txt_tax_name") == [
        (TXN, 1, "VAT"), (TXN, 2, None), ("7-787-2", 1, None)
    ]


def test_date_window_includes_both_whole_days(spark):
    rows = fresh()
    moments = [dt.datetime(2020, 12, 31, 23, 59), dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 3, 23, 59), dt.datetime(2022, 1, 4)]
    rows["transaction_detail"] = [line(num=i, when=when) for i, when in enumerate(moments)]
    td = to_sources(spark, rows).transaction_detail
    assert values(lines.filter_date_window(td, PARAMS.start_date, PARAMS.as_of), "tdt_num_line") == [(1,), (2,)]


def test_offline_sales_need_type_detail_order_date_and_franchise(spark):
    rows = fresh()
    rows["business_unit"].append({**rows["business_unit"][0], "but_idr_business_unit": 2, "but_num_typ_but": 1})
    rows["transaction_detail"] = [
        line(num=1, the_to_type="offline"), line(num=2), line(num=3, the_to_type="offline", tdt_type_detail="deposit"),
        line(num=4, the_to_type="offline", tdt_date_to_ordered=None),
        line(num=5, the_to_type="offline", but_idr_business_unit=2),
        line(num=6, the_to_type="offline", tdt_type_detail="return"),
    ]
    src = to_sources(spark, rows)
    assert values(lines.offline_sale_lines(src.transaction_detail, src.business_unit), "tdt_num_line") == [(1,), (6,)]


def test_union_holds_offline_lines_twice_with_exchanged_labels(spark):
    rows = fresh()
    rows["transaction_detail"] = [line(the_to_type="offline")]
    rows["delivery_detail"] = [delivery(TXN, 1)]
    src = to_sources(spark, rows)
    both = lines.union_line_sets(lines.line_rows(src, PARAMS))
    assert values(both, "cnt_country_code", "store_name", "type_canal") == [
        ("FR", "Lyon", "OUTSTORE"), ("Lyon", "FR", "INSTORE")
    ]


def test_calendar_parts_use_the_calendar_year_and_iso_week(spark):
    rows = fresh()
    rows["transaction_detail"] = [line(when=dt.datetime(2022, 1, 1, 9))]
    made = line_rules.transaction_calendar_parts(to_sources(spark, rows).transaction_detail).first().asDict()
    assert (made["year"], made["month"], made["week"]) == (2022, 1, 52)


def test_cells_and_weeks_add_up_sales_rows(spark):
    rows = fresh()
    add_transaction(rows, "7-787-2", qty=5)
    cash = lines.cash_fact(lines.line_rows(to_sources(spark, rows), PARAMS))
    assert values(facts.period_cells(cash), "row_count", "item_quantity", "amount_including_tax") == [(2, 7, Decimal(48))]
    assert values(facts.weekly_store_totals(cash), "year", "week", "item_quantity") == [(2022, 1, 7)]


def test_source_checks_count_what_the_report_would_lose(spark):
    rows = fresh()
    rows["transaction_detail"] += [
        line(num=2, sku_idr_sku=None), line(txn="7/787/3", cur_idr_currency=99), line(txn="7-11-4"), line(txn="7-11-4")
    ]
    rows["transaction_tender"].append(payment("gone", 9))
    rows["sku"].append({**rows["sku"][0], "sku_idr_sku": 43, "unv_label": " rùn"})
    src = to_sources(spark, rows)
    counts = dict(values(quality.orphan_references(src), "check_name", "orphan_rows"))
    assert counts == {
        "detail_sku": 1, "detail_currency": 1, "detail_business_unit": 0, "detail_delivery": 3,
        "detail_tender": 3, "delivery_detail": 0, "tender_type": 1, "tax_line": 0,
    }
    assert values(quality.malformed_transaction_ids(src.transaction_detail), "the_transaction_id") == [("7/787/3",)]
    mismatched = quality.store_number_mismatch(src.transaction_detail, src.business_unit)
    assert "7-11-4" in {r.the_transaction_id for r in mismatched.collect()}
    assert TXN not in {r.the_transaction_id for r in mismatched.collect()}
    copies = dict(values(quality.duplicate_source_rows(src), "table_name", "extra_copies"))
    assert copies["transaction_detail"] == 1 and copies["sku"] == 0
    assert values(quality.universe_label_variants(src.sku), "unv_label") == [(" rùn",), ("RUN",)]


def test_prorated_lines_add_up_and_count_once_per_payment_type(spark):
    """One line of 24.00 with two channels: with one payment it counts once; a second line is split
    between two payment types."""
    rows = fresh()
    rows["delivery_detail"].append(delivery(TXN, 1))
    add_transaction(rows, "7-787-2", qty=3)
    rows["transaction_tender"].append(payment("7-787-2", 1))
    totals = accounting.prorated_payment_totals(to_sources(spark, rows), PARAMS)
    assert values(totals, "mop", "line_count", "item_quantity", "amount_including_tax") == [
        ("cash", 2, 4, Decimal(36)), ("debit", 1, 1, Decimal(12))
    ]


def test_late_receipts_use_the_first_known_load(spark):
    rows = fresh()
    previous = dt.datetime(2022, 1, 2, 6)
    for number, day in ((2, 1), (3, 1), (4, 2)):
        add_transaction(rows, f"7-787-{number}", when=dt.datetime(2022, 1, day, 10))
    loads = [
        ("7-787-2", dt.datetime(2022, 1, 3, 2)), ("7-787-2", dt.datetime(2022, 1, 9)), ("7-787-2", None),
        ("7-787-3", dt.datetime(2022, 1, 1, 23)), ("7-787-3", dt.datetime(2022, 1, 9)), ("7-787-4", dt.datetime(2022, 1, 3)),
    ]
    frame = spark.createDataFrame(loads, "the_transaction_id string, loaded_at timestamp_ntz")
    late = quality.late_receipts(to_sources(spark, rows), frame, PARAMS, previous)
    assert values(late, "the_transaction_id", "first_loaded_at", "days_late") == [("7-787-2", dt.datetime(2022, 1, 3, 2), 2)]


def test_data_gaps_end_at_days_with_receipts(spark):
    rows = fresh()
    rows["transaction_detail"] += [line(when=dt.datetime(2021, 6, 1, 23), the_transaction_status="canceled")] * 2
    gaps = values(quality.store_data_gaps(to_sources(spark, rows), PARAMS), "but_num_business_unit", "first_day", "last_day", "day_count")
    assert [g[1:] for g in gaps if g[0] == 787] == [
        (dt.date(2021, 1, 1), dt.date(2021, 5, 31), 151), (dt.date(2021, 6, 2), dt.date(2022, 1, 2), 215)
    ]
    others = [g for g in gaps if g[0] != 787]
    assert len(others) == len(PARAMS.store_numbers) - 1
    assert {g[1:] for g in others} == {(dt.date(2021, 1, 1), dt.date(2022, 1, 3), 368)}


def test_reconciliation_explains_every_amount(spark):
    """Lines of 24.00: one with two channels and two payments, its look-alike under another number
    and no tax row, one without an article, one without a currency, and one offline sale."""
    rows = fresh()
    rows["transaction_detail"] += [line(), line(num=2), line(num=3, sku_idr_sku=None), line(num=4, cur_idr_currency=99)]
    rows["delivery_detail"].append(delivery(TXN, 1))
    rows["transaction_tender"].append(payment(TXN, 1))
    add_transaction(rows, "7-787-2", the_to_type="offline")
    made = accounting.sales_reconciliation(to_sources(spark, rows), PARAMS)
    assert values(
        made, "cur_code_currency", "received_amount", "dropped_amount", "merged_amount", "repeated_amount",
        "offline_amount", "sales_table_amount",
    ) == [("EUR", *map(Decimal, (96, -24, -24, 168, 24, 240))), (None, *map(Decimal, (24, -24, 0, 0, 0, 0)))]


def test_performance_merges_universes_and_ignores_further_payments(spark):
    rows = fresh()
    rows["sku"].append({**rows["sku"][0], "sku_idr_sku": 43, "unv_label": "Course"})
    rows["sku"].append({**rows["sku"][0], "sku_idr_sku": 44, "unv_label": "GOLF"})
    add_transaction(rows, "7-787-2", when=dt.datetime(2022, 1, 2, 9), sku_idr_sku=43)
    add_transaction(rows, "7-787-3", when=dt.datetime(2021, 1, 4, 9))
    add_transaction(rows, "7-787-4", when=dt.datetime(2022, 1, 1, 9), sku_idr_sku=44)
    add_transaction(rows, "7-787-5", when=dt.datetime(2021, 7, 1, 9))
    rows["transaction_tender"].append(payment(TXN, 1))
    rows["delivery_detail"].append(delivery(TXN, 1))
    mapping = spark.createDataFrame([("Course", "RUN"), ("GOLF", None)], "unv_label string, canonical_universe string")
    made = performance.year_to_date_performance(to_sources(spark, rows), PARAMS, mapping)
    assert values(made, "universe", "item_quantity_n", "amount_including_tax_n", "amount_including_tax_n_1", "growth") == [
        ("GOLF", 2, Decimal(24), Decimal(0), None), ("RUN", 4, Decimal(48), Decimal(24), 1.0)
    ]


def test_universe_translations_need_two_labels_in_use(spark):
    cash = spark.createDataFrame([("HIKING",), ("Rando",), ("Rando",), ("GOLF",), (None,)], "unv_label string")
    mapping = spark.createDataFrame(
        [("Rando", "HIKING"), ("GOLF", None), ("unused", "GOLF")], "unv_label string, canonical_universe string"
    )
    assert values(quality.universe_translations(cash, mapping), "canonical_universe", "unv_label", "sales_rows") == [
        ("HIKING", "HIKING", 1), ("HIKING", "Rando", 2)
    ]


def test_sales_changes_have_causes_that_add_up(spark):
    """Articles 42 to 46: more sold at a lower price, new, ended, returned more than sold, and a third that rounds."""
    rows = fresh()
    rows["transaction_detail"] = []
    rows["sku"] += [{**rows["sku"][0], "sku_idr_sku": n, "sku_num_sku_r3": 500 + n} for n in range(43, 47)]
    now, before = dt.datetime(2022, 1, 3, 9), dt.datetime(2021, 1, 4, 9)
    sold = [(42, now, 5, 40), (42, before, 2, 20), (43, now, 1, 7), (44, before, 1, 3), (45, now, -1, -9), (45, before, 1, 9),
            (46, now, 1, 1), (46, before, 3, 1)]
    for number, (sku, when, quantity, amount) in enumerate(sold):
        add_transaction(rows, f"7-787-{number}", when=when, qty=quantity, sku_idr_sku=sku, f_to_tax_in=Decimal(amount))
    mapping = spark.createDataFrame([], "unv_label string, canonical_universe string")
    made = performance.sales_change_drivers(to_sources(spark, rows), PARAMS, mapping)
    assert values(made, "universe", "sales_change", *performance.EFFECTS) == [
        ("RUN", Decimal(6), Decimal("29.3333"), Decimal("-9.3333"), Decimal(7), Decimal(-3), Decimal(-18))
    ]


def test_volume_effect_rounds_half_away_from_zero(spark):
    """(q - q1) * a1 / q1 of 0.00005 and 0.000049999999, on either side of zero."""
    df = spark.createDataFrame(
        [(3, 2, Decimal("0.0001")), (1, 2, Decimal("0.0001")), (100000001, 200000001, Decimal("0.0001"))],
        "q long, q1 long, a1 decimal(38,4)",
    )
    assert [r[0] for r in df.select(performance._volume_effect()).collect()] == [Decimal("0.0001"), Decimal("-0.0001"), Decimal(0)]


def test_tax_statement_counts_lines_once_and_finds_wrong_tax(spark):
    """Lines of 20.00 net and 4.00 tax: at 20 % twice (one loaded twice), at 5.5 %, with two rates, and without an article."""
    rows = fresh()
    tax = rows["transaction_tax"][0]
    rows["transaction_detail"] = [line(), line(), line(num=2), line(num=3), line(num=4), line(num=5, sku_idr_sku=None, tdt_item_id=4000000004)]
    rows["transaction_tax"] += [tax, {**tax, "txt_tax_name": "DKT:DEEE", "f_amt_percent": Decimal(1)}, {**tax, "ttx_num_line": 2}]
    rows["transaction_tax"] += [{**tax, "ttx_num_line": 3, "f_amt_percent": Decimal("5.5")}, {**tax, "ttx_num_line": 4}]
    rows["transaction_tax"].append({**tax, "ttx_num_line": 4, "f_amt_percent": Decimal(10)})
    made = taxes.tax_declaration(to_sources(spark, rows), PARAMS)
    assert values(made, "tax_rate", "line_count", "amount_excluding_tax", "tax_amount", "mismatched_lines") == [
        (Decimal(20), 2, Decimal(40), Decimal(8), 0), (Decimal("5.5"), 1, Decimal(20), Decimal(4), 1),
        (None, 2, Decimal(40), Decimal(8), 0),
    ]


def test_serials_are_followed_across_days_and_returns(spark):
    rows = fresh()
    at = lambda day, hour: dt.datetime(2022, 1, day, hour)
    events = [("A", at(1, 9), "sale"), ("A", at(1, 10), "sale"), ("A", at(5, 9), "sale"), ("A", at(5, 9), "sale"),
              ("A", at(5, 10), "return"), ("A", at(6, 9), "sale"), ("B", at(1, 9), "sale"), (" ", at(1, 9), "sale"), (" ", at(2, 9), "sale")]
    rows["transaction_detail"] = [line(when=when, tdt_serial_number_rfid=s, tdt_type_detail=kind) for s, when, kind in events]
    made = audit.serials_sold_twice(to_sources(spark, rows).transaction_detail)
    assert values(made, "tdt_serial_number_rfid", "previous_date_transaction", "the_date_transaction") == [
        ("A", at(1, 10), at(5, 9)), ("A", at(1, 9), at(1, 10))
    ]


def test_cashiers_are_compared_with_the_others_of_their_store(spark):
    rows = fresh()
    plain = {"f_amt_discount": Decimal(0)}
    rows["transaction_detail"] = [
        line(txn="1", **plain), line(txn="1", **plain), line(txn="2", the_transaction_status="canceled", **plain),
        line(txn="3", the_num_operator=12, tdt_type_detail="return", **plain), line(txn="4", the_num_operator=None),
    ]
    made = audit.cashier_review(to_sources(spark, rows), PARAMS)
    assert values(made, "cashier_id", "receipts", *audit.REVIEWED, *[f"expected_{n}" for n in audit.REVIEWED]) == [
        (11, 2, 1, 0, 0, 0.0, 1.0, 1.0), (12, 1, 0, 1, 0, 1 / 3, 0.0, 1 / 3), (None, 1, 0, 0, 1, 1 / 3, 1 / 3, 0.0)
    ]
