"""Column expressions: the line rules, date parts and display formats of the till report."""

from tillsight.functions.formats import format_amount, format_tax_rate
from tillsight.functions.rules import (
    amount_including_tax,
    calendar_month,
    calendar_year,
    classify_channel,
    is_service_item,
    item_code,
    iso_week,
    model_label,
    select_measure,
    store_number_from_id,
    transaction_day,
    use_initial,
)

__all__ = [
    "amount_including_tax",
    "calendar_month",
    "calendar_year",
    "classify_channel",
    "format_amount",
    "format_tax_rate",
    "is_service_item",
    "item_code",
    "iso_week",
    "model_label",
    "select_measure",
    "store_number_from_id",
    "transaction_day",
    "use_initial",
]
