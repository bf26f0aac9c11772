"""The command line runs a named query and writes its result."""

import os
import tempfile

from tillsight.__main__ import query_names, main


def testquery_names_cover_the_report():
    names = query_names()
    assert {"cash_fact", "period_comparison", "refresh_cash_reporting", "listed_stores"} <= set(names)
    assert "report_params" not in names


def test_query_writes_its_result(spark, data_dir):
    output = os.path.join(tempfile.mkdtemp(prefix="tillsight-cli-"), "stores")
    main(["query", "listed_stores", "--source", os.path.join(data_dir, "sf0.001"),
          "--as-of", "2023-03-31", "--output", output])
    assert spark.read.parquet(output).count() == 25
