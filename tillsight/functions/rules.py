"""Business rules of a receipt line, as Spark Column expressions.

All rules are built from ``pyspark.sql.functions`` so they compile into whole-stage code; none
needs a UDF. Each takes and returns ``Column`` objects, so a caller can apply it to any frame
that carries the named source columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.config import (
    INITIAL_EXEMPT_ITEMS,
    INSTORE,
    INSTORE_CODES,
    OUTSTORE,
    OUTSTORE_CODES,
    SERVICE_ITEM_LABELS,
    UNIT_PRICE_FAMILY,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_channel(code: Column | str = "rdt_idr_reallocated_digital_type") -> Column:
    """Sales channel of a delivery's digital-type code: INSTORE, OUTSTORE, or null for any other code."""
    code = _col(code)
    return F.when(code.isin(*INSTORE_CODES), F.lit(INSTORE)).when(
        code.isin(*OUTSTORE_CODES), F.lit(OUTSTORE)
    )


def is_service_item(item_id: Column | str = "tdt_item_id") -> Column:
    """True for the home-delivery, rental-voucher and kiosk-order items; null for a null id."""
    return _col(item_id).isin(*SERVICE_ITEM_LABELS)


def use_initial(
    item_id: Column | str = "tdt_item_id", sku_r3: Column | str = "sku_num_sku_r3"
) -> Column:
    """Whether a line reports its rung-up (``_initial``) measures instead of the regularised ones.

    It holds for a service item, or for an article numbered 0 whose item is not exempt. A null
    comparison counts as false, so the result is never null.
    """
    item_id, sku_r3 = _col(item_id), _col(sku_r3)
    unknown_article = (sku_r3 == 0) & ~item_id.isin(*INITIAL_EXEMPT_ITEMS)
    return F.coalesce(is_service_item(item_id) | unknown_article, F.lit(False))


def select_measure(initial: Column | str, regular: Column | str, use_initial_col: Column) -> Column:
    """The rung-up value when ``use_initial_col`` holds, else the regularised one."""
    return F.when(use_initial_col, _col(initial)).otherwise(_col(regular))


def item_code(
    item_id: Column | str = "tdt_item_id", sku_r3: Column | str = "sku_num_sku_r3"
) -> Column:
    """Service items report their own id; every other line its article number."""
    item_id = _col(item_id)
    return F.when(is_service_item(item_id), item_id.cast("long")).otherwise(_col(sku_r3))


def model_label(
    item_id: Column | str = "tdt_item_id", label: Column | str = "mdl_label"
) -> Column:
    """Fixed label of a service item, else the article's model label unchanged."""
    item_id = _col(item_id)
    expr = None
    for code, text in SERVICE_ITEM_LABELS.items():
        cond = item_id == F.lit(code)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr.otherwise(_col(label))


def amount_including_tax(use_initial_col: Column) -> Column:
    """Amount including tax: the unit price for the unit-price family (not times quantity), else
    the rung-up or regularised amount by ``use_initial_col``. A null family fails the first rule."""
    return (
        F.when(F.col("fam_idr_family") == F.lit(UNIT_PRICE_FAMILY), F.col("f_pri_regular_sales_unit"))
        .when(use_initial_col, F.col("f_to_tax_in_initial"))
        .otherwise(F.col("f_to_tax_in"))
    )


def store_number_from_id(txn_id: Column | str = "the_transaction_id") -> Column:
    """Second '-'-separated field of a receipt id, as text; '' when the id has no second field."""
    return F.split_part(_col(txn_id), F.lit("-"), F.lit(2))


def calendar_year(ts: Column | str) -> Column:
    return F.year(_col(ts))


def calendar_month(ts: Column | str) -> Column:
    return F.month(_col(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO 8601 week number. It is reported beside the calendar year, not the ISO year, so
    2021-01-01 is year 2021, week 53."""
    return F.weekofyear(_col(ts))


def transaction_day(ts: Column | str) -> Column:
    return _col(ts).cast("date")
