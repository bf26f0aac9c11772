"""Every query with reference SQL gives the same rows as DuckDB running that SQL, on the
smallest extract and on the extract with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillsight.operators.performance import EFFECTS, PERFORMANCE_KEYS
from tillsight.plans import queries
from tillsight.plans.sql import load, names

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql(spark, data_dir, dataset, name):
    source_dir = os.path.join(data_dir, dataset)
    if not os.path.isdir(source_dir):
        pytest.skip(f"no {dataset} tables")
    assert_same_rows(getattr(queries, name)(spark, source_dir), source_dir, load(name))


@pytest.mark.parametrize("dataset", DATASETS)
def test_causes_of_sales_changes_add_up_to_the_performance(spark, data_dir, dataset):
    source_dir = os.path.join(data_dir, dataset)
    changes = queries.sales_change_drivers(spark, source_dir)
    totals = queries.year_to_date_performance(spark, source_dir)
    change = F.col("amount_including_tax_n") - F.col("amount_including_tax_n_1")
    expected = {tuple(r) for r in totals.select(*PERFORMANCE_KEYS, change).collect()}
    assert {(*r[:5], r.sales_change) for r in changes.collect()} == expected
    assert changes.where(F.col("sales_change") != sum(F.col(name) for name in EFFECTS)).isEmpty()


def test_results_stay_readable_while_other_jobs_rewrite(spark, data_dir):
    source_dir = os.path.join(data_dir, "sf0.001")
    first = queries.cash_fact(spark, source_dir)
    expected = first.count()
    queries.period_comparison(spark, source_dir).count()
    queries.refresh_cash_reporting(spark, source_dir).count()
    queries.cash_fact_window_refresh(spark, source_dir).count()
    assert first.count() == expected
