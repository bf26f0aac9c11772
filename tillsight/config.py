"""Report parameters and the fixed business constants of the till report.

The constants below are the values the report has always used; they are kept here, in one
place, as plain data so that the rules in :mod:`tillsight.functions.rules` read as business
rules rather than magic numbers.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import SparkSession

# Store numbers (``but_num_business_unit``) of the franchise stores the report covers.
LISTED_STORE_NUMBERS: tuple[int, ...] = (
    787, 1067, 2708, 1944, 1094, 2444, 2426, 580, 2556, 440, 441, 2770, 775,
    2635, 2670, 2671, 2627, 770, 2668, 978, 2776, 2698, 404, 745, 2857,
)

# Reallocated digital-type codes of a delivery, by sales channel. Any other code has no channel.
INSTORE_CODES: tuple[int, ...] = (0, 2, 6, 7, 8, 9)
OUTSTORE_CODES: tuple[int, ...] = (1, 3, 4, 5, 10)
INSTORE = "INSTORE"
OUTSTORE = "OUTSTORE"

# Service items and the fixed model label shown for each: home delivery, rental voucher and
# kiosk order. Their item id is reported as the item code, and their rung-up measures are used.
SERVICE_ITEM_LABELS: dict[int, str] = {
    4000000004: "Livraison a domicile",
    6000000006: "Bon de location",
    7000000007: "Commande borne",
}

# Item ids that keep their regularised measures even when the article number is 0.
INITIAL_EXEMPT_ITEMS: tuple[int, ...] = (1000000001,)

# Article family whose amount including tax is the regular unit price.
UNIT_PRICE_FAMILY = 3398

# Tax names left out of the tax-rate join (the eco-tax). The match is exact.
EXCLUDED_TAX_NAMES: tuple[str, ...] = ("DKT:DEEE",)

# The status that removes a receipt from the report. The match is exact; null also removes it.
EXCLUDED_STATUS = "canceled"

# Offline till lines: their detail types, order type and the franchise store type.
OFFLINE_DETAIL_TYPES: tuple[str, ...] = ("sale", "return")
OFFLINE_ORDER_TYPE = "offline"
FRANCHISE_STORE_TYPE = 7

# Number of payment types the spot-check preview returns.
PREVIEW_ROWS = 1000

# The four money measures and all five measures of a sales row.
MONEY_MEASURES: tuple[str, ...] = (
    "tax_amount",
    "amount_excluding_tax",
    "amount_including_tax",
    "discount_amount_including_tax",
)
MEASURES: tuple[str, ...] = ("item_quantity",) + MONEY_MEASURES


# Spark settings the report's jobs rely on at scale. Each is applied only where the session
# leaves it unset, so a cluster's own configuration always wins.
RECOMMENDED_SPARK_CONF: dict[str, str] = {
    # Re-plan joins and partition counts from runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The sales table's distinct and sum reuse the join's partitioning on the transaction id.
    # Should one transaction hold a large share of the lines, split it in the join anyway and
    # let the aggregate shuffle on its full key (with map-side partial aggregation) instead.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A join on (transaction, line) may use a partitioning on the transaction alone, so receipt
    # lines are shuffled once for all their joins.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set each recommended Spark setting that the session does not set itself."""
    for key, value in RECOMMENDED_SPARK_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


@dataclasses.dataclass(frozen=True)
class ReportParams:
    """Parameters of one report run.

    ``as_of`` of ``None`` means the run date: :meth:`resolved` replaces it with the session's
    current date once, so that every table of a run uses the same day.

    The three flags are corrections of the report's historical behaviour, all off by default:

    * ``align_union`` keeps offline rows under their true country and store name;
    * ``exact_period_totals`` stops a day's and its comparison day's row counts from scaling
      each other's totals;
    * ``match_currency`` makes a grid row only see sales in its own currency.
    """

    start_date: dt.date = dt.date(2021, 1, 1)
    as_of: dt.date | None = None
    store_numbers: tuple[int, ...] = LISTED_STORE_NUMBERS
    preview_rows: int = PREVIEW_ROWS
    align_union: bool = False
    exact_period_totals: bool = False
    match_currency: bool = False

    def resolved(self, spark: SparkSession) -> "ReportParams":
        """Return a copy whose ``as_of`` is a fixed date (the session's current date if unset)."""
        if self.as_of is not None:
            return self
        today = spark.sql("SELECT current_date() AS d").first()["d"]
        return dataclasses.replace(self, as_of=today)

    def with_options(self, **changes) -> "ReportParams":
        return dataclasses.replace(self, **changes)

    @property
    def year_start(self) -> dt.date:
        if self.as_of is None:
            raise ValueError("as_of is not resolved; call resolved(spark) first")
        return dt.date(self.as_of.year, 1, 1)

    def key(self) -> str:
        """A stable text form, used to keep outputs of different parameter sets apart. The run date is left out: each
        day's run goes on with the tables of the last."""
        return repr(dataclasses.astuple(dataclasses.replace(self, as_of=None)))
