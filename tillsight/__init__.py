"""Till reporting on Spark.

From receipt lines, deliveries, payments and taxes of a retail franchise, with their
article, store, currency, payment-type and calendar dimensions, the package builds:

* ``cash_fact``: sales measures per transaction, item, channel, payment type and tax rate;
* ``cash_fact_formatted``: the same with payment types summed away and amounts as display text;
* ``reporting_spine``: a dense year-to-date grid of day x store x channel x payment type x universe;
* ``period_comparison``: the grid, zero-filled, with each day's totals beside its comparison day's;

plus data-quality reports on the sources, windowed and streaming refreshes of the sales table,
and an accounting view that counts every receipt line once.

Every step is a ``DataFrame -> DataFrame`` function over Spark's built-in operators, so Catalyst
plans the joins, pushes filters into the Parquet scans and prunes columns.
"""

from tillsight.config import ReportParams

__all__ = ["ReportParams"]
