"""Source checks: a missing required column is reported and stops the build."""

import os
import tempfile

import pytest

from tillsight.operators import quality
from tillsight.plans.reporting import CashReport
from tillsight.sources import SOURCE_TABLES, MissingColumnsError, Sources


@pytest.fixture(scope="module")
def broken_dir(spark, data_dir):
    """A copy of the smallest extract whose sku table lacks unv_label and whose currency
    column names are upper case (both defects are made up for the test)."""
    source = os.path.join(data_dir, "sf0.001")
    target = tempfile.mkdtemp(prefix="tillsight-sources-")
    for name in SOURCE_TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "sku":
            df = df.drop("unv_label")
        if name == "currency":
            df = df.toDF(*[c.upper() for c in df.columns])
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_missing_column_is_reported(spark, broken_dir):
    rows = {r.table_name: (r.row_count, r.missing_columns) for r in quality.source_column_check(spark, broken_dir).collect()}
    assert rows["sku"][1] == "unv_label"
    assert rows["currency"][1] == ""
    assert all(rows[t][1] == "" for t in SOURCE_TABLES if t != "sku")
    assert set(rows) == set(SOURCE_TABLES)


def test_missing_column_stops_the_build(spark, broken_dir):
    with pytest.raises(MissingColumnsError, match="unv_label"):
        Sources.load(spark, broken_dir)
    with pytest.raises(MissingColumnsError):
        CashReport.open(spark, broken_dir)


def test_upper_case_names_are_read_lower_case(spark, broken_dir):
    src = Sources.load(spark, broken_dir, check=False)
    assert src.currency.columns == ["cur_idr_currency", "cur_code_currency"]
