"""Row numbers of the ordered grid agree with a plain sort."""

import datetime as dt

from tillsight.operators.spine import MEMBER_ORDERS, SPINE_COLUMNS, ordered_product

DAY, STORE = "the_date_transaction date, the_date_transaction_comp date", (
    "cnt_country_code string, store_name string, store_number string, cur_code_currency string, type_canal string"
)


def test_positions_follow_display_order(spark):
    days = [(2023, 1, 1, dt.date(2023, 1, d), dt.date(2022, 1, d)) for d in (3, 1, 2)]
    stores = [("FR", "Lyon", "787", "EUR"), ("BE", None, "775", "EUR"), (None, "X", "1", None)]
    members = [
        spark.createDataFrame(days, f"year int, month int, week int, {DAY}"),
        spark.createDataFrame([(*s, c) for s in stores for c in ("OUTSTORE", "INSTORE")], STORE),
        spark.createDataFrame([("cash",), (None,)], "mop string"),
        spark.createDataFrame([("RUN",), (None,), ("run ",)], "unv_label string"),
    ]
    rows = ordered_product(members).collect()
    order = [c for columns in MEMBER_ORDERS for c in columns]
    key = lambda row: tuple((row[c] is None, row[c] or 0) for c in order)
    assert [r.row_number for r in sorted(rows, key=key)] == list(range(1, 3 * 6 * 2 * 3 + 1))
    assert set(rows[0].asDict()) == {*SPINE_COLUMNS, "row_number"}
