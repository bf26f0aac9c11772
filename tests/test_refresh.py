"""Windowed and streaming refreshes of the written sales table end equal to a full build."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import add_transaction, fresh, to_sources
from tillsight.config import ReportParams
from tillsight.operators import facts, lines, spine
from tillsight.plans.reporting import CashReport
from tillsight.sources import Sources, TableStore, shared_folder
from tillsight.sources.store import keep
from tillsight.streaming import incremental

PARAMS = ReportParams(as_of=dt.date(2023, 3, 31))


def scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tillsight-test-"), name)


def same_bag(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_window_refresh_keeps_older_days_and_rebuilds_recent_ones(spark, data_dir):
    source_dir = os.path.join(data_dir, "odd")
    full = Sources.load(spark, source_dir)
    store = TableStore(spark, scratch("store"))
    # The earlier table is built from lines whose March 2023 part had not arrived yet.
    early = full.replace(
        transaction_detail=full.transaction_detail.where(F.col("the_date_transaction") < "2023-03-10")
    )
    CashReport(early, PARAMS, store).build_cash_fact()
    # Rows of older days that the refresh must leave as written: drop them from the sources.
    late = full.replace(
        transaction_detail=full.transaction_detail.where(F.col("the_date_transaction") >= "2022-06-01")
    )
    refreshed = CashReport(late, PARAMS, store).refresh_window(dt.date(2023, 3, 1))
    before = lines.cash_fact(lines.line_rows(early, PARAMS)).where("the_date_transaction < '2023-03-01'")
    after = lines.cash_fact(lines.line_rows(late, PARAMS)).where("the_date_transaction >= '2023-03-01'")
    assert same_bag(refreshed, before.unionByName(after))
    first_rows = sorted(map(tuple, refreshed.collect()), key=repr)
    # A second run over the same sources changes nothing.
    again = CashReport(late, PARAMS, store).refresh_window(dt.date(2023, 3, 1))
    assert sorted(map(tuple, again.collect()), key=repr) == first_rows


def test_files_of_any_order_and_age_end_equal_to_a_full_build(spark, monkeypatch):
    """Made-up receipts arrive in files: a recent one, one dated two years earlier, one that repeats a row and adds a
    line to the first receipt; then a file is replaced under its old name. Articles, payment types, payments and taxes
    change, and at last a file is replaced by one of another name."""
    rows = fresh()
    add_transaction(rows, "7-787-2", when=dt.datetime(2021, 1, 4, 10), qty=5)
    rows["transaction_tax"].append({**rows["transaction_tax"][0], "ttx_num_line": 2})
    rows["transaction_tender"][1]["tnt_idr_tender_type"] = 1
    first, old = rows["transaction_detail"]
    folder, store, recomputed = scratch("arrivals"), TableStore(spark, scratch("store")), []
    recompute = incremental.IncrementalSales.recomputed

    def watched(self, touched, arrived, tables):
        recomputed.append({r[0] for r in touched.collect()})
        return recompute(self, touched, arrived, tables)

    monkeypatch.setattr(incremental.IncrementalSales, "recomputed", watched)
    os.makedirs(folder)

    def arrive(name, lines_of_file, at):
        frame = to_sources(spark, {**rows, "transaction_detail": lines_of_file}).transaction_detail
        staged = scratch("staged")
        frame.coalesce(1).write.parquet(staged)
        part = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
        os.replace(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))
        os.utime(os.path.join(folder, f"{name}.parquet"), (at, at))

    def check(lines_so_far, *transactions):
        """The table equals a full build, and only the lines of ``transactions`` were worked on."""
        recomputed.clear()
        src = to_sources(spark, rows)
        made = incremental.run_incremental_cash_fact(spark, folder, src, PARAMS, store, files_per_batch=1, buckets=4)
        full = to_sources(spark, {**rows, "transaction_detail": lines_so_far})
        expected = lines.cash_fact(lines.line_rows(full, PARAMS))
        columns = ("the_transaction_id", "store_name", "item_quantity", "tax_rate")
        assert sorted(made.select(*columns).collect()) == sorted(expected.select(*columns).collect())
        assert same_bag(made, expected)
        assert set().union(*recomputed) == set(transactions)

    one, other = first["the_transaction_id"], old["the_transaction_id"]
    now = 1_700_000_000
    more = {**first, "tdt_num_line": 2, "f_qty_item": 7}
    arrive("a", [first], now)
    check([first], one)
    arrive("b", [old], now - 30 * 86_400)
    arrive("c", [first, more], now + 10)
    check([first, old, more], one, other)
    changed = {**old, "f_qty_item": 9}
    arrive("b", [changed], now + 20)
    check([first, changed, more], one, other)
    # A new article that nobody bought, and another name of the payment type that only one transaction has.
    rows["sku"].append({**rows["sku"][0], "sku_idr_sku": 43})
    rows["tender_type"][1]["tnt_tender_type"] = "card"
    check([first, changed, more], other)
    payments = rows["transaction_tender"]
    rows["transaction_tender"] = [p for p in payments if p["the_transaction_id"] != other]
    rows["transaction_tax"][0]["f_amt_percent"] += 1
    check([first, changed, more], one, other)
    rows["transaction_tender"] = payments
    third = {**first, "the_transaction_id": other, "tdt_num_line": 3, "sku_idr_sku": 44}
    arrive("e", [third], now + 25)
    check([first, changed, more, third], other)
    rows["sku"].append({**rows["sku"][0], "sku_idr_sku": 44, "unv_label": "new"})
    check([first, changed, more, third], other)
    os.rename(os.path.join(folder, "b.parquet"), scratch("replaced"))
    arrive("d", [old], now + 30)
    check([first, old, more, third], one, other)


def test_a_batch_reads_only_its_buckets_and_renews_only_its_months(spark, monkeypatch):
    rows = fresh()
    for i in range(2, 30):
        add_transaction(rows, f"7-787-{i}", when=dt.datetime(2021, 1 + i % 12, 4, 10), qty=i)
    src, store = to_sources(spark, rows), TableStore(spark, scratch("store"))
    sales = incremental.IncrementalSales(src, PARAMS, store, buckets=16)
    name, at = F.lit("f").alias("file_path"), F.lit(dt.datetime(2022, 1, 1)).alias("file_modification_time")
    arriving = src.transaction_detail.select("*", name, at)
    sales.merge_batch(arriving.where("the_transaction_id <> '7-787-5'"), 0)
    before, read = store.published(), []
    monkeypatch.setattr(TableStore, "read", lambda self, version, plain=TableStore.read: read.append(version) or plain(self, version))
    sales.merge_batch(arriving.where("the_transaction_id = '7-787-5'"), 1)
    buckets = {folder.rsplit("/", 1)[1] for v in read if v.name == "arrived_lines" and v.partitions for folder in v.folders}
    months = [folder.split("/", 2)[2] for v in read if v.name == "cash_fact" and v.partitions for folder in v.folders]
    assert len(buckets) == 1 and months == ["year=2021/month=6"]
    assert len(set(store.published()["cash_fact"].folders) - set(before["cash_fact"].folders)) == 1
    sales.merge_batch(arriving.where("the_transaction_id = '7-787-5'"), 1)  # repeated after a stop
    assert store.read(store.published()["arrived_lines"]).count() == len(rows["transaction_detail"])
    monkeypatch.setattr(incremental, "BATCHES_APART", 2)
    sales.put_lines_together()
    assert store.read(store.published()["arrived_lines"]).count() == len(rows["transaction_detail"])
    assert same_bag(sales.sales(), lines.cash_fact(lines.line_rows(src, PARAMS)))
    # A later run date brings in lines that were dated after the last one.
    early = incremental.IncrementalSales(src, PARAMS.with_options(as_of=dt.date(2021, 6, 1)), store, buckets=16)
    early.follow_changes()  # the first time notes what everything else looks like
    early.follow_changes()
    assert same_bag(early.sales(), lines.cash_fact(lines.line_rows(src, early.params)))


def stopped(*_, **__):
    raise InterruptedError("the job was stopped")


def test_a_stopped_refresh_leaves_the_tables_of_the_last_one(spark, monkeypatch):
    rows, params = fresh(), ReportParams(as_of=dt.date(2022, 1, 3))
    store = TableStore(spark, scratch("store"))
    CashReport(to_sources(spark, rows), params, store).refresh()
    before = {name: sorted(map(tuple, store.read(v).collect()), key=repr) for name, v in store.published().items()}
    assert {"cash_fact", "cash_fact_formatted", "reporting_spine", "period_comparison"} < set(before)
    rows["transaction_detail"][0]["f_qty_item"] = 9
    changed = to_sources(spark, rows)

    def tables_now():
        now = TableStore(spark, store.root)
        return {name: sorted(map(tuple, now.read(v).collect()), key=repr) for name, v in now.published().items()}

    # Stopped after the sales table, and again with all tables written but none published.
    with monkeypatch.context() as patch:
        patch.setattr(CashReport, "_write_comparison", stopped)
        with pytest.raises(InterruptedError):
            CashReport(changed, params, TableStore(spark, store.root)).refresh()
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "publish", stopped)
        with pytest.raises(InterruptedError):
            CashReport(changed, params, TableStore(spark, store.root)).refresh()
    assert tables_now() == before
    result = CashReport(changed, params, TableStore(spark, store.root)).refresh()
    assert [r.mop for r in result.preview.collect()] == [r[0] for r in tables_now()["active_payment_preview"]] == ["cash"]
    assert {r.item_quantity for r in store.read(store.published()["cash_fact"]).collect()} == {9}


def test_a_stopped_window_refresh_does_not_undo_a_full_one(spark, monkeypatch):
    rows, params = fresh(), ReportParams(as_of=dt.date(2022, 1, 3))
    store = TableStore(spark, scratch("store"))
    day = dt.date(2022, 1, 2)
    CashReport(to_sources(spark, rows), params, store).refresh()
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "publish", stopped)
        with pytest.raises(InterruptedError):
            CashReport(to_sources(spark, rows), params, TableStore(spark, store.root)).refresh_window(day)
    rows["transaction_detail"][0]["f_qty_item"] = 9
    report = CashReport(to_sources(spark, rows), params, TableStore(spark, store.root))
    report.refresh()
    assert [r.item_quantity for r in report.refresh_window(day).collect()] == [9]


def test_the_next_day_renews_only_its_months(spark):
    """Sales of three months; the refresh of the next day also finds the days between, and writes nothing else."""
    rows = fresh()
    for i, when in enumerate([dt.datetime(2021, 11, 8, 9), dt.datetime(2021, 12, 31, 9), dt.datetime(2022, 1, 4, 9)]):
        add_transaction(rows, f"7-787-{i + 2}", when=when, qty=i + 3)
    first = ReportParams(as_of=dt.date(2022, 1, 3))
    source = "/data/extract"
    assert TableStore.for_dataset(spark, source, first).root == TableStore.for_dataset(
        spark, source, first.with_options(as_of=dt.date(2022, 1, 5))).root
    store = TableStore(spark, scratch("store"))
    CashReport(to_sources(spark, rows), first, store).refresh()
    before = store.published()
    later = first.with_options(as_of=dt.date(2022, 1, 5))
    report = CashReport(to_sources(spark, rows), later, store)
    table = report.refresh_window(dt.date(2022, 1, 5))
    assert same_bag(table, report.cash_fact())
    after = store.published()
    for name in ("cash_fact", "daily_cells", "cash_fact_formatted"):
        kept = set(before[name].folders) & set(after[name].folders)
        assert {folder.split("/", 2)[2] for folder in kept} == {"year=2021/month=11", "year=2021/month=12"}
        assert after[name].as_of == later.as_of
    full = CashReport(to_sources(spark, rows), later, TableStore(spark, scratch("store"))).refresh()
    assert same_bag(store.read(after["period_comparison"]), full_comparison(report))
    assert full.preview.count() == store.read(after["active_payment_preview"]).count()


def full_comparison(report):
    cash = report.cash_fact()
    grid = spine.reporting_spine(cash, report.sources.day_calendar, report.params)
    return report.period_comparison(grid, facts.daily_cells(cash))


def test_versions_take_turns_and_frames_stay_readable(spark):
    store = TableStore(spark, scratch("store"))
    frames = []
    for i in range(6):
        frames.append(store.replace(spark.range(i, i + 3), "numbers"))
        assert {r.id for r in frames[-1].collect()} == {i, i + 1, i + 2}
        assert len(frames) < 2 or {r.id for r in frames[-2].collect()} == {i - 1, i, i + 1}
    assert len([n for n in os.listdir(f"{store.root}/numbers") if n.startswith("version=")]) == 3


def test_intermediate_tables_go_once_a_job_has_written_its_results(spark):
    kept = os.path.join(shared_folder(spark), "tillsight/kept", spark.sparkContext.applicationId)
    keep(spark.range(1))
    before = set(os.listdir(kept))
    CashReport(to_sources(spark, fresh()), PARAMS, TableStore(spark, scratch("store"))).refresh()
    assert set(os.listdir(kept)) == before


def test_grid_follows_the_calendar_and_an_emptied_month(spark):
    rows = fresh()
    params = ReportParams(as_of=dt.date(2022, 1, 3))
    store = TableStore(spark, scratch("store"))
    report = CashReport(to_sources(spark, rows), params, store)
    result = report.refresh()
    assert [r.mop for r in result.preview.collect()] == ["cash"]
    for day in rows["day_calendar"]:
        day["day_id_day_comp"] = day["day_id_day"] - dt.timedelta(days=371)
    add_transaction(rows, "7-787-2", when=dt.datetime(2021, 12, 4, 10))
    rows["transaction_detail"] = rows["transaction_detail"][1:]
    changed = CashReport(to_sources(spark, rows), params, store)
    cash = changed.refresh_window(dt.date(2021, 12, 1))
    assert cash.where("year = 2022").count() == 0 and cash.count() > 0
    days = changed.build_reporting_spine(cash).select("the_date_transaction", "the_date_transaction_comp").distinct()
    assert {(d - c).days for d, c in days.collect()} == {371}


def test_window_refresh_empties_a_month_that_lost_all_its_rows(spark, data_dir):
    source_dir = os.path.join(data_dir, "odd")
    full = Sources.load(spark, source_dir)
    store = TableStore(spark, scratch("store"))
    CashReport(full, PARAMS, store).build_cash_fact()
    # March 2023 lines withdrawn from the sources after the table was written.
    withdrawn = full.replace(
        transaction_detail=full.transaction_detail.where(F.col("the_date_transaction") < "2023-03-01")
    )
    refreshed = CashReport(withdrawn, PARAMS, store).refresh_window(dt.date(2023, 3, 1))
    assert refreshed.where("year = 2023 AND month = 3").count() == 0
    expected = lines.cash_fact(lines.line_rows(full, PARAMS)).where("the_date_transaction < '2023-03-01'")
    assert same_bag(refreshed, expected)
