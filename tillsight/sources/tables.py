"""The source tables: their required columns, and loading them as DataFrames.

Sources are Parquet datasets named ``<name>.parquet`` under one folder (a file or a folder of
part files; both read the same). Column names are matched ignoring case and lower-cased on load.
Only the columns a query uses are read: Spark prunes the rest at the scan.
"""

from __future__ import annotations

import concurrent.futures
import dataclasses

from pyspark.sql import DataFrame, SparkSession

# Columns each source must provide, in their documented order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "transaction_detail": (
        "the_transaction_id", "tdt_num_line", "the_date_transaction", "the_transaction_status",
        "the_num_operator", "the_to_type", "tdt_type_detail", "tdt_date_to_ordered",
        "tdt_item_id", "tdt_serial_number_rfid", "sku_idr_sku", "cur_idr_currency",
        "but_idr_business_unit", "f_qty_item", "f_qty_item_initial", "f_amt_tax",
        "f_amt_tax_initial", "f_to_tax_ex", "f_to_tax_ex_initial", "f_to_tax_in",
        "f_to_tax_in_initial", "f_amt_discount", "f_amt_discount_initial",
        "f_pri_regular_sales_unit",
    ),
    "sku": (
        "sku_idr_sku", "sku_num_sku_r3", "sku_ean_num", "mdl_num_model", "mdl_label",
        "fam_idr_family", "family_label", "unv_num_univers", "unv_label",
    ),
    "delivery_detail": ("the_transaction_id", "rdt_idr_reallocated_digital_type"),
    "currency": ("cur_idr_currency", "cur_code_currency"),
    "business_unit": (
        "but_idr_business_unit", "but_num_business_unit", "but_num_typ_but",
        "but_name_business_unit", "cnt_country_code",
    ),
    "transaction_tender": ("the_transaction_id", "tnt_idr_tender_type"),
    "tender_type": ("tnt_idr_tender_type", "tnt_tender_type", "tnt_tender_group"),
    "transaction_tax": ("the_transaction_id", "ttx_num_line", "txt_tax_name", "f_amt_percent"),
    "day_calendar": ("day_id_day", "day_id_day_comp"),
}
SOURCE_TABLES: tuple[str, ...] = tuple(REQUIRED_COLUMNS)


class MissingColumnsError(ValueError):
    """A source lacks a column the build needs; the build stops before reading any data."""


def source_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source with lower-cased column names. No rows are read until an action runs."""
    df = spark.read.parquet(source_path(base_dir, name))
    lowered = [c.lower() for c in df.columns]
    return df if lowered == df.columns else df.toDF(*lowered)


def missing_columns(df: DataFrame, name: str) -> list[str]:
    """Required columns of source ``name`` that ``df`` lacks, in ascending order."""
    present = {c.lower() for c in df.columns}
    return sorted(c for c in REQUIRED_COLUMNS[name] if c not in present)


def require_columns(df: DataFrame, name: str) -> DataFrame:
    missing = missing_columns(df, name)
    if missing:
        raise MissingColumnsError(f"source {name} lacks required columns: {', '.join(missing)}")
    return df


@dataclasses.dataclass(frozen=True)
class Sources:
    """The nine source tables of a report run."""

    transaction_detail: DataFrame
    sku: DataFrame
    delivery_detail: DataFrame
    currency: DataFrame
    business_unit: DataFrame
    transaction_tender: DataFrame
    tender_type: DataFrame
    transaction_tax: DataFrame
    day_calendar: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, check: bool = True) -> "Sources":
        """Read all nine sources from ``base_dir``; with ``check``, stop on a missing column.

        Each read infers the table's schema from its file footers (a small Spark job); the nine
        reads are independent, so they run concurrently."""
        with concurrent.futures.ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
            futures = {name: pool.submit(read_table, spark, base_dir, name) for name in SOURCE_TABLES}
            frames = {name: future.result() for name, future in futures.items()}
        if check:
            for name, df in frames.items():
                require_columns(df, name)
        return cls(**frames)

    def replace(self, **frames: DataFrame) -> "Sources":
        return dataclasses.replace(self, **frames)

    def items(self):
        return ((name, getattr(self, name)) for name in SOURCE_TABLES)
