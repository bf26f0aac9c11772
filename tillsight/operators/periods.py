"""The zero-filled daily comparison of each grid row's day with its comparison day.

The historical report joins the grid to the sales table twice at row level, once on the day and
once on the comparison day, and sums afterwards; with ``n`` current and ``m`` comparison rows,
each side's total is thereby multiplied by the other side's row count (at least 1). The same
numbers come from joining per-cell totals and row counts instead of rows:

    x_n   = (sum of x over current rows, 0 if none)    * max(m, 1)
    x_n_1 = (sum of x over comparison rows, 0 if none) * max(n, 1)

so the join never builds the ``n x m`` rows. ``exact_period_totals`` drops the factors.
The grid is far larger than the cells, so both periods' totals are made per cell and the grid is joined
to them once. The join hashes the cells and lets the grid's rows pass by: a grid divided by store and
payment type, as it is made, is neither shuffled nor sorted.
Matching is plain equality (a null never matches). Currency is not matched unless
``match_currency``: a store with two currencies then shows the same mixed totals under each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import MEASURES, ReportParams
from tillsight.operators.facts import CELL_KEYS
from tillsight.operators.spine import year_to_date_days

COMPARISON_KEYS: tuple[str, ...] = (
    "year", "month", "week", "cnt_country_code", "cur_code_currency", "store_name",
    "store_number", "type_canal", "the_date_transaction", "mop", "unv_label",
)
COMPARISON_COLUMNS: tuple[str, ...] = COMPARISON_KEYS + tuple(
    f"{m}{side}" for m in MEASURES for side in ("_n", "_n_1")
)


def _side(cells: DataFrame, keys: tuple[str, ...], side: str) -> DataFrame:
    """``cells`` as one side (``_n`` or ``_n_1``) of the comparison, with nulls on the other."""
    columns = []
    for name in ("row_count", *MEASURES):
        for suffix in ("_n", "_n_1"):
            value = F.col(name) if suffix == side else F.lit(None).cast(cells.schema[name].dataType)
            columns.append(value.alias(name + suffix))
    return cells.select(*keys, *columns)


def compared_cells(current: DataFrame, comparison: DataFrame, keys: tuple[str, ...], exact: bool) -> DataFrame:
    """The totals of each cell's day and comparison day, both under the day; null where nothing is summed."""
    sides = _side(current, keys, "_n").unionByName(_side(comparison, keys, "_n_1"))
    values = [name + suffix for name in ("row_count", *MEASURES) for suffix in ("_n", "_n_1")]
    sums = sides.groupBy(*keys).agg(*[F.sum(value).alias(value) for value in values])

    def total(measure: str, suffix: str, other: str) -> F.Column:
        summed = F.col(measure + suffix)
        made = summed if exact else summed * F.coalesce(F.col(f"row_count{other}"), F.lit(1))
        return made.cast("long" if measure == "item_quantity" else "decimal(38,4)").alias(measure + suffix)

    totals = [total(m, *pair) for m in MEASURES for pair in (("_n", "_n_1"), ("_n_1", "_n"))]
    return sums.select(*keys, *totals)


def period_comparison(
    spine: DataFrame, cells: DataFrame, calendar: DataFrame, params: ReportParams
) -> DataFrame:
    """Each grid row with the five measures for its day (``_n``) and comparison day (``_n_1``).

    ``cells`` are the sales table's daily cells. Each side first keeps only those of its own days. The
    predicates name their ``year`` and ``month`` too, so a table stored by month is pruned to the months
    each side needs."""
    keys = CELL_KEYS + (("cur_code_currency",) if params.match_currency else ())
    day = F.col("the_date_transaction")
    year_to_date = (
        (F.col("year") == params.as_of.year)
        & (F.col("month") <= params.as_of.month)
        & day.between(F.lit(params.year_start), F.lit(params.as_of))
    )
    comp_day = F.col("day_id_day_comp")
    # At most one row per year-to-date day: a bounded broadcast.
    comparison_days = year_to_date_days(calendar, params).select(
        F.year(comp_day).alias("year"), F.month(comp_day).alias("month"), comp_day.alias("the_date_transaction"), "day_id_day"
    ).distinct()
    # The months those days fall in: at most thirteen, known before the scan, so the cells
    # are pruned to them statically.
    months = comparison_days.select("year", "month").distinct().collect()
    in_months = F.lit(False)
    for row in months:
        in_months = in_months | ((F.col("year") == row["year"]) & (F.col("month") == row["month"]))
    comparison = (
        cells.where(in_months)
        .join(F.broadcast(comparison_days), ["year", "month", "the_date_transaction"])
        .withColumn("the_date_transaction", F.col("day_id_day"))
    )
    totals = compared_cells(cells.where(year_to_date), comparison, keys, params.exact_period_totals)
    joined = spine.join(totals.hint("shuffle_hash"), list(keys), "left")
    measures = []
    for name in COMPARISON_COLUMNS[len(COMPARISON_KEYS):]:
        zero = F.lit(0).cast(totals.schema[name].dataType)
        measures.append(F.coalesce(F.col(name), zero).alias(name))
    return joined.select(*COMPARISON_KEYS, *measures)


def nonzero_quantity_rows(comparison: DataFrame) -> DataFrame:
    """Comparison rows with a current-day quantity other than 0; negative totals stay."""
    return comparison.where(F.col("item_quantity_n") != 0)


def active_payment_preview(comparison: DataFrame, rows: int) -> DataFrame:
    """Payment type of up to ``rows`` comparison rows that sold something on the day.

    The rows are the first ones in key order, so the preview is reproducible; only the top
    ``rows`` of each partition travel to the final merge."""
    order = [F.col(k).asc_nulls_last() for k in COMPARISON_KEYS]
    return nonzero_quantity_rows(comparison).orderBy(*order).limit(rows).select("mop")
