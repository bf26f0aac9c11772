"""Small source tables built in the test, for hand-worked cases.

The base case is one receipt line of store 787 on 2022-01-03; each case changes a few rows.
All values are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillsight.sources import REQUIRED_COLUMNS, Sources

MONEY = DecimalType(18, 4)
TYPES = {
    "tdt_num_line": IntegerType(), "the_date_transaction": TimestampNTZType(),
    "tdt_date_to_ordered": TimestampNTZType(), "the_num_operator": LongType(),
    "tdt_item_id": LongType(), "sku_idr_sku": LongType(), "cur_idr_currency": LongType(),
    "but_idr_business_unit": LongType(), "f_qty_item": LongType(), "f_qty_item_initial": LongType(),
    "sku_num_sku_r3": LongType(), "mdl_num_model": LongType(), "fam_idr_family": LongType(),
    "unv_num_univers": LongType(), "rdt_idr_reallocated_digital_type": IntegerType(),
    "but_num_business_unit": LongType(), "but_num_typ_but": IntegerType(),
    "tnt_idr_tender_type": LongType(), "ttx_num_line": IntegerType(),
    "f_amt_percent": DecimalType(9, 4), "day_id_day": DateType(), "day_id_day_comp": DateType(),
}


def schema(table: str) -> StructType:
    return StructType(
        [StructField(c, TYPES.get(c, MONEY if c.startswith("f_") else StringType())) for c in REQUIRED_COLUMNS[table]]
    )


def line(txn="7-787-1", num=1, when=dt.datetime(2022, 1, 3, 10), qty=2, **changes):
    row = {
        "the_transaction_id": txn, "tdt_num_line": num, "the_date_transaction": when,
        "the_transaction_status": "finished", "the_num_operator": 11, "the_to_type": "online",
        "tdt_type_detail": "sale", "tdt_date_to_ordered": when, "tdt_item_id": 42,
        "tdt_serial_number_rfid": None, "sku_idr_sku": 42, "cur_idr_currency": 1,
        "but_idr_business_unit": 1, "f_qty_item": qty, "f_qty_item_initial": 3,
        "f_amt_tax": Decimal(4), "f_amt_tax_initial": Decimal(6), "f_to_tax_ex": Decimal(20),
        "f_to_tax_ex_initial": Decimal(30), "f_to_tax_in": Decimal(24),
        "f_to_tax_in_initial": Decimal(36), "f_amt_discount": Decimal(1),
        "f_amt_discount_initial": Decimal(2), "f_pri_regular_sales_unit": Decimal(12),
    }
    row.update(changes)
    return row


def base_rows() -> dict[str, list[dict]]:
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(1100)]
    return {
        "transaction_detail": [line()],
        "sku": [{
            "sku_idr_sku": 42, "sku_num_sku_r3": 555, "sku_ean_num": "3000000000042",
            "mdl_num_model": 7, "mdl_label": "RUN SHOE", "fam_idr_family": 10,
            "family_label": "SHOES", "unv_num_univers": 1, "unv_label": "RUN",
        }],
        "delivery_detail": [{"the_transaction_id": "7-787-1", "rdt_idr_reallocated_digital_type": 0}],
        "currency": [{"cur_idr_currency": 1, "cur_code_currency": "EUR"},
                     {"cur_idr_currency": 2, "cur_code_currency": "CHF"}],
        "business_unit": [{
            "but_idr_business_unit": 1, "but_num_business_unit": 787, "but_num_typ_but": 7,
            "but_name_business_unit": "Lyon", "cnt_country_code": "FR",
        }],
        "transaction_tender": [{"the_transaction_id": "7-787-1", "tnt_idr_tender_type": 0}],
        "tender_type": [{"tnt_idr_tender_type": 0, "tnt_tender_type": "cash", "tnt_tender_group": "CASH"},
                        {"tnt_idr_tender_type": 1, "tnt_tender_type": "debit", "tnt_tender_group": "CARD"}],
        "transaction_tax": [{"the_transaction_id": "7-787-1", "ttx_num_line": 1,
                             "txt_tax_name": "VAT", "f_amt_percent": Decimal(20)}],
        "day_calendar": [{"day_id_day": d, "day_id_day_comp": d - dt.timedelta(days=364)} for d in days],
    }


def add_transaction(rows: dict, txn: str, when=dt.datetime(2022, 1, 3, 10), qty=2, **changes) -> None:
    """Add a copy of the base transaction under its own id, with its delivery, tender and tax."""
    rows["transaction_detail"].append(line(txn=txn, when=when, qty=qty, **changes))
    rows["delivery_detail"].append({"the_transaction_id": txn, "rdt_idr_reallocated_digital_type": 0})
    rows["transaction_tender"].append({"the_transaction_id": txn, "tnt_idr_tender_type": 0})
    rows["transaction_tax"].append({"the_transaction_id": txn, "ttx_num_line": 1,
                                    "txt_tax_name": "VAT", "f_amt_percent": Decimal(20)})


def to_sources(spark: SparkSession, rows: dict[str, list[dict]]) -> Sources:
    frames = {}
    for table in REQUIRED_COLUMNS:
        sch = schema(table)
        data = [tuple(r.get(f.name) for f in sch.fields) for r in rows[table]]
        frames[table] = spark.createDataFrame(data, sch)
    return Sources(**frames)


def fresh() -> dict[str, list[dict]]:
    return copy.deepcopy(base_rows())
