"""Fixed-width display text for tax rates and amounts.

Both formats round half away from zero first (``round`` on a decimal), so the text never shows
a value the rounding did not produce, and a value that rounds to zero never gets a minus sign.
A magnitude too wide for the field is shown as a sign (or blank) followed by '#' marks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widths of the two fields and their overflow marks.
TAX_RATE_WIDTH = 6
TAX_RATE_OVERFLOW = "##.##"
AMOUNT_WIDTH = 16
AMOUNT_OVERFLOW = "### ### ###.###"


def _sign(rounded: Column) -> Column:
    return F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))


def format_tax_rate(rate: Column | str) -> Column:
    """A percentage as six characters: optional '-', integer digits, '.', two decimals,
    left-padded with blanks (20 -> ' 20.00', -5.5 -> ' -5.50'). Null stays null."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    rounded = F.round(rate.cast("decimal(38,4)"), 2)
    magnitude = F.abs(rounded).cast("decimal(38,2)")
    text = F.lpad(F.concat(_sign(rounded), magnitude.cast("string")), TAX_RATE_WIDTH, " ")
    overflow = F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit(" ")), F.lit(TAX_RATE_OVERFLOW))
    return F.when(rounded.isNull(), F.lit(None).cast("string")).when(
        magnitude >= 100, overflow
    ).otherwise(text)


def format_amount(amount: Column | str) -> Column:
    """An amount as sixteen characters: optional '-', integer digits in groups of three separated
    by a blank, '.', three decimals, left-padded with blanks (-1234.5 -> '      -1 234.500').
    Null stays null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    rounded = F.round(amount.cast("decimal(38,4)"), 3)
    magnitude = F.abs(rounded)
    grouped = F.translate(F.format_number(magnitude, 3), ",", " ")
    text = F.lpad(F.concat(_sign(rounded), grouped), AMOUNT_WIDTH, " ")
    overflow = F.concat(F.when(rounded < 0, F.lit("-")).otherwise(F.lit(" ")), F.lit(AMOUNT_OVERFLOW))
    return F.when(rounded.isNull(), F.lit(None).cast("string")).when(
        magnitude >= 1_000_000_000, overflow
    ).otherwise(text)
