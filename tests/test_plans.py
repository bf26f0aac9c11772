"""Physical plans: filters reach the scans, no Python in the hot path, no row-level product."""

import datetime as dt
import os

import pytest

from tillsight.config import ReportParams, apply_recommended_conf
from tillsight.operators import facts, lines, periods, spine
from tillsight.plans import queries
from tillsight.sources import Sources

PARAMS = ReportParams(as_of=dt.date(2023, 3, 31))


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources.load(spark, os.path.join(data_dir, "sf0.001"))


def test_sales_table_plan(src, capsys):
    text = plan_text(lines.cash_fact(lines.line_rows(src, PARAMS)), capsys)
    assert "GreaterThanOrEqual(the_date_transaction" in text
    assert "Not(EqualTo(the_transaction_status,canceled))" in text
    assert "In(but_num_business_unit" in text
    for slow in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in text
    # Only the columns the report uses are read from the receipt lines.
    assert "f_qty_item_initial" in text and "ReadSchema" in text


def test_sales_table_sums_in_the_join_partitions(spark, src, capsys):
    """With tables too big to broadcast, the joins on the transaction id shuffle on it; the
    distinct and the sum group by keys that include it, so no exchange sits between the last
    join and the final aggregate."""
    apply_recommended_conf(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(lines.cash_fact(lines.line_rows(src, PARAMS)), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tree = text.split("\n\n")[0]
    top = tree[: tree.find("Join")]
    assert "SortMergeJoin" in tree
    assert "Exchange" not in top
    assert top.count("HashAggregate") == 4
    # The lines are shuffled once on the transaction id, for all three joins.
    shuffles = [node for node in text.split("\n\n") if ") Exchange" in node and "f_qty_item_initial" in node]
    assert len([node for node in shuffles if "hashpartitioning(the_transaction_id" in node]) == 1


def test_comparison_joins_cells_not_rows(src, capsys):
    cash = lines.cash_fact(lines.line_rows(src, PARAMS))
    grid = spine.reporting_spine(cash, src.day_calendar, PARAMS)
    text = plan_text(periods.period_comparison(grid, facts.daily_cells(cash), src.day_calendar, PARAMS), capsys)
    assert "CartesianProduct" not in text
    assert "count(1)" in text


@pytest.mark.parametrize("name", [
    "refresh_cash_reporting",
    "period_comparison",
    "nonzero_quantity_rows",
    "active_payment_preview",
    "period_comparison_exact",
    "period_comparison_by_currency",
])
def test_the_grid_is_compared_where_it_is_made(spark, data_dir, monkeypatch, capsys, name):
    """With cells too big to broadcast, the grid's rows go from their last multiplication through the join
    without a shuffle or a sort."""
    made, compare = [], periods.period_comparison

    def recorded(*args):
        made.append(compare(*args))
        return made[-1]

    monkeypatch.setattr(periods, "period_comparison", recorded)
    getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan_text(made[0].select("*"), capsys).split("\n\n")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above = tree[: tree.index("BroadcastNestedLoopJoin")]
    assert above.count("ShuffledHashJoin") == 1
    assert "Exchange" not in above and "Sort" not in above


def test_hot_transaction_is_split_and_result_unchanged(spark, data_dir, capsys):
    """A third of the lines under one transaction id: adaptive execution splits that id in the
    joins (the grouping then shuffles on its full key) and the sales table is unchanged."""
    from pyspark.sql import functions as F

    apply_recommended_conf(spark)
    src = Sources.load(spark, os.path.join(data_dir, "sf0.01"))
    # A receipt id made up for the test, given to every third line.
    hot = "7-787-999999"
    skewed = src.replace(
        transaction_detail=src.transaction_detail.withColumn(
            "the_transaction_id",
            F.when(F.col("tdt_num_line") % 3 == 0, F.lit(hot)).otherwise(F.col("the_transaction_id")),
        ),
        delivery_detail=src.delivery_detail.unionByName(
            src.delivery_detail.limit(1).withColumn("the_transaction_id", F.lit(hot))
        ),
        transaction_tender=src.transaction_tender.unionByName(
            src.transaction_tender.limit(1).withColumn("the_transaction_id", F.lit(hot))
        ),
    )
    expected = sorted(map(tuple, lines.cash_fact(lines.line_rows(skewed, PARAMS)).collect()), key=repr)
    # Test-sized thresholds, so that one transaction of a small extract counts as skewed.
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        df = lines.cash_fact(lines.line_rows(skewed, PARAMS))
        got = sorted(map(tuple, df.collect()), key=repr)
        df.explain()
        plan = capsys.readouterr().out
    finally:
        for key in small:
            spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true) [the_transaction_id" in plan, [l for l in plan.splitlines() if "Join" in l or "Exchange" in l]
    assert got == expected
