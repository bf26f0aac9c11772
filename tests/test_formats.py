"""Display formats and line rules on edge values, nulls included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from tillsight.functions import classify_channel, format_amount, format_tax_rate, store_number_from_id


@pytest.mark.parametrize(
    "value, text",
    [
        ("20", " 20.00"), ("0.5", "  0.50"), ("-5.5", " -5.50"), ("5.555", "  5.56"),
        ("99.995", " ##.##"), ("-100", "-##.##"), ("-0.004", "  0.00"), ("99.994", " 99.99"), (None, None),
    ],
)
def test_tax_rate_text(spark, value, text):
    df = spark.createDataFrame([(Decimal(value) if value else None,)], StructType([StructField("r", DecimalType(9, 4))]))
    assert df.select(format_tax_rate("r")).first()[0] == text


@pytest.mark.parametrize(
    "value, text",
    [
        ("0", "           0.000"), ("-0.0004", "           0.000"), ("-123.5", "        -123.500"),
        ("-1234.5", "      -1 234.500"), ("1234.5665", "       1 234.567"),
        ("999999999.9995", " ### ### ###.###"), ("-999999999.9994", "-999 999 999.999"),
        ("1000000", "   1 000 000.000"), (None, None),
    ],
)
def test_amount_text(spark, value, text):
    df = spark.createDataFrame([(Decimal(value) if value else None,)], StructType([StructField("a", DecimalType(38, 4))]))
    assert df.select(format_amount("a")).first()[0] == text


def test_channel_codes(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, None]],
                               StructType([StructField("rdt_idr_reallocated_digital_type", LongType())]))
    got = [r[0] for r in df.select(classify_channel()).collect()]
    assert got == ["INSTORE", "OUTSTORE", "INSTORE", "OUTSTORE", "OUTSTORE", "OUTSTORE",
                   "INSTORE", "INSTORE", "INSTORE", "INSTORE", "OUTSTORE", None, None]


def test_store_number_from_id(spark):
    df = spark.createDataFrame([("7-787-12",), ("7787-1",), ("abc",), ("7/787/1",), ("7-0787 -1",)], ["the_transaction_id"])
    got = [r[0] for r in df.select(store_number_from_id()).collect()]
    assert got == ["787", "1", "", "", "0787 "]


def test_formats_stay_in_generated_code(spark, capsys):
    df = spark.range(3).select(F.col("id").cast("decimal(18,4)").alias("a"))
    df.select(format_amount("a"), format_tax_rate("a")).explain()
    plan = capsys.readouterr().out
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "PythonUDF" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan
