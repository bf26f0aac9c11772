"""Bookkeeping views against a brute-force pandas computation over the same tables."""

import datetime as dt
import os

import pandas as pd
import pytest

from tillsight.config import LISTED_STORE_NUMBERS, ReportParams
from tillsight.operators import accounting
from tillsight.sources import Sources

PARAMS = ReportParams(as_of=dt.date(2023, 3, 31))
KEYS = ["store_number", "store_name", "cnt_country_code", "cur_code_currency", "the_date_transaction"]


def brute_force_lines(source_dir: str, require_partners: bool) -> pd.DataFrame:
    def read(table):
        return pd.read_parquet(os.path.join(source_dir, f"{table}.parquet"))

    td, bu, cur, sku = read("transaction_detail"), read("business_unit"), read("currency"), read("sku")
    day = td["the_date_transaction"].dt.date
    td = td[(day >= PARAMS.start_date) & (day <= PARAMS.as_of)]
    td = td[td["the_transaction_status"].notna() & (td["the_transaction_status"] != "canceled")]
    td = td.drop_duplicates()
    bu = bu[bu["but_num_business_unit"].isin(LISTED_STORE_NUMBERS)]
    how = "inner" if require_partners else "left"
    df = td.merge(bu, on="but_idr_business_unit").merge(cur, on="cur_idr_currency", how=how).merge(
        sku, on="sku_idr_sku", how=how
    )
    if require_partners:
        tender, types = read("transaction_tender"), read("tender_type")
        paid = set(tender.merge(types, on="tnt_idr_tender_type")["the_transaction_id"])
        delivered = set(read("delivery_detail")["the_transaction_id"])
        df = df[df["the_transaction_id"].isin(paid) & df["the_transaction_id"].isin(delivered)]
    service = df["tdt_item_id"].isin([4000000004, 6000000006, 7000000007])
    # SQL three-valued logic: a null item id makes "not the exempt item" unknown, hence false.
    unknown = (df["sku_num_sku_r3"] == 0) & df["tdt_item_id"].notna() & (df["tdt_item_id"] != 1000000001)
    initial = (service | unknown).astype(bool)
    out = pd.DataFrame({
        "store_number": df["but_num_business_unit"],
        "store_name": df["but_name_business_unit"],
        "cnt_country_code": df["cnt_country_code"],
        "cur_code_currency": df["cur_code_currency"],
        "the_date_transaction": df["the_date_transaction"].dt.date,
        "item_quantity": df["f_qty_item_initial"].where(initial, df["f_qty_item"]),
        "amount_including_tax": df["f_pri_regular_sales_unit"].where(
            df["fam_idr_family"] == 3398, df["f_to_tax_in_initial"].where(initial, df["f_to_tax_in"])
        ),
    })
    return out


def totals(df: pd.DataFrame) -> dict:
    grouped = df.groupby(KEYS, dropna=False).agg(
        n=("item_quantity", "size"),
        q=("item_quantity", lambda s: s.sum(min_count=1)),
        a=("amount_including_tax", lambda s: s.sum(min_count=1)),
    )
    return {k: (int(v.n), _num(v.q), _num(v.a)) for k, v in grouped.iterrows()}


def _num(value):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    return int(value) if isinstance(value, float) else value


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_accounting_totals_count_each_line_once(spark, data_dir, dataset):
    source_dir = os.path.join(data_dir, dataset)
    src = Sources.load(spark, source_dir)
    got = accounting.accounting_sales_totals(src, PARAMS).toPandas()
    expected = totals(brute_force_lines(source_dir, require_partners=False))
    actual = {
        tuple(None if pd.isna(v) else v for v in r[KEYS]): (r.line_count, _num(r.item_quantity), _num(r.amount_including_tax))
        for _, r in got.iterrows()
    }
    assert actual == {tuple(None if pd.isna(x) else x for x in k): v for k, v in expected.items()}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_prorated_shares_add_up_to_each_line(spark, data_dir, dataset):
    source_dir = os.path.join(data_dir, dataset)
    src = Sources.load(spark, source_dir)
    got = accounting.prorated_payment_totals(src, PARAMS).toPandas()
    by_store_day = got.groupby(KEYS, dropna=False).agg(
        q=("item_quantity", lambda s: s.sum(min_count=1)),
        a=("amount_including_tax", lambda s: s.sum(min_count=1)),
    )
    actual = {tuple(None if pd.isna(x) else x for x in k): (_num(v.q), _num(v.a)) for k, v in by_store_day.iterrows()}
    expected = {
        tuple(None if pd.isna(x) else x for x in k): (q, a)
        for k, (_, q, a) in totals(brute_force_lines(source_dir, require_partners=True)).items()
    }
    assert actual == expected


def test_split_is_exact_for_negative_amounts(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(Decimal("-0.0007"), 3, i) for i in (1, 2, 3)] + [(Decimal("10.0001"), 2, i) for i in (1, 2)],
        "total decimal(18,4), parts long, idx int",
    )
    shares = df.select("total", accounting._split(F.col("total"), F.col("parts"), F.col("idx"), 10_000).alias("s"))
    sums = {r.total: r.s for r in shares.groupBy("total").agg(F.sum("s").alias("s")).collect()}
    assert sums == {Decimal("-0.0007"): Decimal("-0.0007"), Decimal("10.0001"): Decimal("10.0001")}
