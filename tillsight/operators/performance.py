"""Year-to-date sales against the comparison days, each sale counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import MEASURES, ReportParams
from tillsight.operators.lines import sale_lines
from tillsight.operators.spine import year_to_date_days
from tillsight.sources import Sources

PERFORMANCE_KEYS = ("cnt_country_code", "store_name", "store_number", "cur_code_currency", "universe")


def _counted_days(src: Sources, params: ReportParams) -> DataFrame:
    """(day, in_n, in_n_1): how often a sale of that day counts in the year to date and in the
    comparison; a comparison day counts once for each day that names it."""
    days = year_to_date_days(src.day_calendar, params)
    current = days.select(F.col("day_id_day").alias("day"), F.lit(1).alias("in_n"), F.lit(0).alias("in_n_1"))
    compared = days.select(F.col("day_id_day_comp").alias("day"), F.lit(0).alias("in_n"), F.lit(1).alias("in_n_1"))
    both = current.unionByName(compared).where("day is not null")
    return both.groupBy("day").agg(F.max("in_n").alias("in_n"), F.sum("in_n_1").alias("in_n_1"))


def counted_sales(src: Sources, params: ReportParams, mapping: DataFrame) -> DataFrame:
    """The sale lines of the year to date and of its comparison days, with their ``universe`` and how often each counts on
    either side (``in_n``, ``in_n_1``).

    ``mapping`` (unv_label, canonical_universe) merges translated labels; a label without a
    canonical universe stands for itself. The receipt lines are read from the first counted day on."""
    days = _counted_days(src, params)
    first = days.agg(F.min("day")).first()[0]
    if first:
        params = params.with_options(start_date=max(first, params.start_date))
    names = mapping.select("unv_label", "canonical_universe").distinct()
    return (
        sale_lines(src, params)
        .join(days, F.col("the_date_transaction") == F.col("day"))
        .join(names, "unv_label", "left")
        .withColumn("universe", F.coalesce("canonical_universe", "unv_label"))
    )


def _totals(*measures: str) -> list[Column]:
    """The sum of each measure over the year to date (``_n``) and over the comparison days (``_n_1``)."""
    totals = []
    for measure in measures:
        kind = "long" if measure == "item_quantity" else "decimal(38,4)"
        for side in ("n", "n_1"):
            total = F.coalesce(F.sum(F.col(measure) * F.col(f"in_{side}")), F.lit(0))
            totals.append(total.cast(kind).alias(f"{measure}_{side}"))
    return totals


def year_to_date_performance(src: Sources, params: ReportParams, mapping: DataFrame) -> DataFrame:
    """Per store, currency and universe: the five measures of the year to date (``_n``) and of its
    comparison days (``_n_1``), and the growth of the amount including tax (null unless the
    comparison amount is positive). ``mapping`` is that of :func:`counted_sales`."""
    sales = counted_sales(src, params, mapping)
    now, before = (F.col(f"amount_including_tax_{side}").cast("double") for side in ("n", "n_1"))
    totals = sales.groupBy(*PERFORMANCE_KEYS).agg(*_totals(*MEASURES))
    return totals.withColumn("growth", F.when(before > 0, now / before - 1))


EFFECTS = ("volume_effect", "price_effect", "new_article_effect", "ended_article_effect", "other_effect")


def _volume_effect() -> Column:
    """The change in quantity at the comparison days' average price, rounded half away from zero to 4 decimals. It is
    divided in whole ten-thousandths, since a decimal division would round once more."""
    change = "(cast(q - q1 as decimal(20,0)) * cast(a1 * 10000 as decimal(38,0)))"
    rounded = F.expr(f"(2 * abs({change}) + q1) div (2 * cast(q1 as decimal(20,0)))")
    return F.when(F.expr(f"{change} < 0"), -rounded).otherwise(rounded).cast("decimal(38,0)") * F.lit("0.0001").cast("decimal(4,4)")


def sales_change_drivers(src: Sources, params: ReportParams, mapping: DataFrame) -> DataFrame:
    """Per store, currency and universe: why sales including tax of the year to date differ from the comparison days'.

    Each article's change goes to new articles (not sold on the comparison days), ended ones (not sold this year), or is
    split between quantity and price; articles without a positive quantity on both sides are ``other_effect``. The
    five effects add up to ``sales_change``. ``mapping`` is that of :func:`counted_sales`."""
    measures = _totals("item_quantity", "amount_including_tax")
    articles = (
        counted_sales(src, params, mapping).groupBy(*PERFORMANCE_KEYS, "item_code", "sku_ean_num")
        .agg(*measures, F.max("in_n").alias("sold_now"), F.max("in_n_1").alias("sold_before"))
        .withColumnsRenamed({"item_quantity_n": "q", "item_quantity_n_1": "q1", "amount_including_tax_n": "a", "amount_including_tax_n_1": "a1"})
    )
    cause = (
        F.when(F.col("sold_before") == 0, "new_article_effect").when(F.col("sold_now") == 0, "ended_article_effect")
        .when((F.col("q") > 0) & (F.col("q1") > 0), "volume_effect").otherwise("other_effect")
    )
    articles = articles.select(*PERFORMANCE_KEYS, (F.col("a") - F.col("a1")).alias("change"), cause.alias("cause"),
                               F.when(cause == "volume_effect", _volume_effect()).alias("volume"))
    parts = {name: F.when(F.col("cause") == name, F.col("change")) for name in EFFECTS}
    parts |= {"volume_effect": F.col("volume"), "price_effect": F.col("change") - F.col("volume")}
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)")
    return articles.groupBy(*PERFORMANCE_KEYS).agg(
        total(F.col("change")).alias("sales_change"), *[total(parts[name]).alias(name) for name in EFFECTS]
    )
