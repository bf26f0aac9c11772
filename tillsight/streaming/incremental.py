"""Keep the written sales table current while receipt lines arrive as files.

Every group of the sales table belongs to one transaction. Arrived lines are therefore kept in buckets of
transactions, and each micro-batch recomputes the transactions it brings lines of, from all their lines, and
replaces their rows. It reads only the buckets of those transactions and renews only the months of their lines.
Late lines, repeated rows and second lines of an old receipt need no special care, and the stream holds no
state of its own.

Deliveries, payments and taxes may come after their lines or be corrected, and so may articles, stores,
currencies and payment types. Hashes of their rows show on the next start which transactions use something that
changed; only those are recomputed.

A file is read once, and a small table lists the files read. If one was replaced or is gone, the next start builds
a new generation of the tables from all files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import ReportParams
from tillsight.operators import lines
from tillsight.operators.joins import TXN
from tillsight.sources import REQUIRED_COLUMNS, Sources, TableStore
from tillsight.sources.store import Version, discarding_kept, keep

TABLE = "cash_fact"
MONTHS = ("year", "month")
ARRIVED = "arrived_lines"
READ_FILES = "read_files"
DETAIL_HASHES = "detail_hashes"
DIMENSION_HASHES = "dimension_hashes"
DETAILS = ("delivery_detail", "transaction_tender", "transaction_tax")
# Each dimension's key column, by which lines (for payment types: payments) refer to it.
DIMENSIONS = {
    "sku": "sku_idr_sku", "currency": "cur_idr_currency", "business_unit": "but_idr_business_unit",
    "tender_type": "tnt_idr_tender_type",
}
FILE_COLUMNS = ("_metadata.file_path", "_metadata.file_modification_time")
LINE_BUCKETS = 64
# Arrived lines are put together again when so many batches have brought some.
BATCHES_APART = 32
LINES_TOGETHER = -1


def bucket_of(buckets: int) -> Column:
    """The bucket of a line's transaction."""
    return F.pmod(F.xxhash64(TXN), F.lit(buckets)).cast("int").alias("bucket")


def _row_hash(name: str) -> Column:
    """A hash of a row of source ``name``, in a type whose sums cannot overflow."""
    columns = REQUIRED_COLUMNS[name]
    return F.xxhash64(F.lit(name), *columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)").alias("hash")


def detail_hashes(src: Sources) -> DataFrame:
    """(transaction, hash) over its deliveries, payments and taxes."""
    rows = reduce(DataFrame.unionByName, [getattr(src, name).select(TXN, _row_hash(name)) for name in DETAILS])
    return rows.groupBy(TXN).agg(F.sum("hash").alias("hash"))


def dimension_hashes(src: Sources) -> DataFrame:
    """(source, key, hash) of every article, currency, store and payment type."""
    rows = [
        getattr(src, name).select(F.lit(name).alias("source"), F.col(key).cast("long").alias("key"), _row_hash(name))
        for name, key in DIMENSIONS.items()
    ]
    return reduce(DataFrame.unionByName, rows).groupBy("source", "key").agg(F.sum("hash").alias("hash"))


def changed_rows(now: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose hash is new, different or gone."""
    return now.join(known.withColumnRenamed("hash", "known"), keys, "full").where("not hash <=> known").select(*keys)


class IncrementalSales:
    """One generation of the sales table and of the lines it was made from."""

    def __init__(self, src: Sources, params: ReportParams, store: TableStore, buckets: int = LINE_BUCKETS):
        self.src, self.params, self.store, self.buckets = src, params, store, buckets

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of lines to the arrived ones and bring its transactions up to date in the sales table.
        All changes are published together, and running the same batch again gives the same tables."""
        with discarding_kept(self.spark):
            tables = self.store.published()
            placed = batch.withColumns({"batch": F.lit(batch_id), "bucket": bucket_of(self.buckets)})
            arrived = self.store.write(placed, ARRIVED, ("batch", "bucket"))
            new_lines = self.store.read(arrived)
            files = new_lines.select("file_path", "file_modification_time").distinct()
            if READ_FILES in tables:
                files = files.unionByName(self.store.read(tables[READ_FILES])).distinct()
            touched = keep(new_lines.select(TXN).distinct())
            if ARRIVED in tables:
                arrived = arrived.with_partitions_of(tables[ARRIVED].where(lambda p: int(p["batch"]) != batch_id))
            versions = [arrived, self.store.write(files.coalesce(1), READ_FILES)]
            self.store.publish(*versions, *self.recomputed(touched, arrived, tables))

    def recomputed(self, touched: DataFrame, arrived: Version, tables: dict[str, Version]) -> list[Version]:
        """The sales table with the rows of the ``touched`` transactions made anew from all their arrived lines."""

        def of_touched(df: DataFrame) -> DataFrame:
            return df.join(touched, TXN, "left_semi")

        buckets = {row.bucket for row in touched.select(bucket_of(self.buckets)).distinct().collect()}
        found = keep(of_touched(self.store.read(arrived.where(lambda p: int(p["bucket"]) in buckets))))
        details = {name: of_touched(getattr(self.src, name)) for name in DETAILS}
        rows = lines.line_rows(self.src.replace(transaction_detail=found, **details), self.params)
        sales = lines.cash_fact(rows, self.params.align_union)
        if TABLE not in tables:
            return [self.store.write(sales, TABLE, MONTHS, self.params.as_of)]
        # Earlier sales of these transactions lie in the months of their lines, too.
        day = F.col("the_date_transaction")
        months = {tuple(row) for row in found.select(F.year(day), F.month(day)).distinct().collect()}

        def renewed(partition: dict[str, str]) -> bool:
            return (int(partition["year"]), int(partition["month"])) in months

        others = self.store.read(tables[TABLE].where(renewed)).join(touched, TXN, "left_anti").select(*sales.columns)
        version = self.store.write(others.unionByName(sales), TABLE, MONTHS, self.params.as_of)
        return [version.with_partitions_of(tables[TABLE].where(lambda p: not renewed(p)))]

    def users_of(self, changed: DataFrame, arrived: Version) -> list[DataFrame]:
        """The transactions that refer to one of the ``changed`` dimension rows (source, key), by source."""
        found = []
        for (source,) in changed.select("source").distinct().collect():
            key = DIMENSIONS[source]
            users = self.src.transaction_tender if source == "tender_type" else self.store.read(arrived)
            keys = changed.where(F.col("source") == source).select(F.col("key").alias(key))
            found.append(users.select(TXN, F.col(key).cast("long").alias(key)).join(keys, key, "left_semi").select(TXN))
        return found

    def lines_between(self, arrived: Version, one: dt.date, other: dt.date) -> DataFrame:
        """The transactions with lines dated after the earlier and up to the later of two run dates."""
        first, last = sorted((one, other))
        return lines.filter_date_window(self.store.read(arrived), first + dt.timedelta(days=1), last).select(TXN)

    def follow_changes(self) -> None:
        """Recompute the transactions whose deliveries, payments or taxes changed since the last run, that use an
        article, store, currency or payment type that changed, or that another run date brings in or leaves out."""
        with discarding_kept(self.spark):
            tables = self.store.published()
            details, dimensions = keep(detail_hashes(self.src)), keep(dimension_hashes(self.src))
            versions = []
            if DETAIL_HASHES in tables and TABLE in tables:
                arrived, known_day = tables[ARRIVED], tables[TABLE].as_of
                changed = keep(changed_rows(dimensions, self.store.read(tables[DIMENSION_HASHES]), ["source", "key"]))
                found = [changed_rows(details, self.store.read(tables[DETAIL_HASHES]), [TXN]), *self.users_of(changed, arrived)]
                if known_day != self.params.as_of:
                    found.append(self.lines_between(arrived, known_day, self.params.as_of))
                touched = keep(reduce(DataFrame.unionByName, found).distinct())
                if not touched.isEmpty():
                    versions = self.recomputed(touched, arrived, tables)
                elif changed.isEmpty():
                    return
            hashes = [self.store.write(details, DETAIL_HASHES), self.store.write(dimensions, DIMENSION_HASHES)]
            self.store.publish(*versions, *hashes)

    def put_lines_together(self) -> None:
        """Store the arrived lines of many batches as those of one, so that a bucket has few files."""
        arrived = self.store.published().get(ARRIVED)
        batches = {int(arrived.partition_of(folder)["batch"]) for folder in arrived.folders} if arrived else set()
        if len(batches) >= BATCHES_APART:
            together = self.store.read(arrived).withColumn("batch", F.lit(LINES_TOGETHER))
            self.store.replace(together, ARRIVED, ("batch", "bucket"))

    def sales(self) -> DataFrame:
        """The sales table as it stands."""
        table = self.store.published().get(TABLE)
        if table:
            return self.store.read(table)
        return self.spark.createDataFrame([], lines.cash_fact(lines.line_rows(self.src, self.params)).schema)


def current_generation(spark: SparkSession, lines_dir: str, store: TableStore) -> TableStore:
    """The tables of the last generation if all files it read are still there unchanged, else a new one. Only
    the folder is listed; no receipt line is read."""
    number = 0
    while store.child(f"generation-{number + 1}").published():
        number += 1
    generation = store.child(f"generation-{number}")
    read = generation.published().get(READ_FILES)
    if not read:
        return generation
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(lines_dir).select(*FILE_COLUMNS)
    gone = generation.read(read).exceptAll(files)
    return generation if gone.isEmpty() else store.child(f"generation-{number + 1}")


def run_incremental_cash_fact(
    spark: SparkSession, lines_dir: str, src: Sources, params: ReportParams, store: TableStore,
    files_per_batch: int | None = None, buckets: int = LINE_BUCKETS,
) -> DataFrame:
    """Read every receipt-line file under ``lines_dir`` that has not been read yet, however old its
    date, recompute the transactions that use anything else that changed, and return the sales table.

    ``files_per_batch`` limits a micro-batch, not the run. ``buckets`` is the number of parts that arrived lines are
    stored in; a store keeps the number it began with."""
    store = current_generation(spark, lines_dir, store)
    sales = IncrementalSales(src, params, store, buckets)
    sales.follow_changes()
    stream = spark.readStream.schema(src.transaction_detail.schema).option("maxFileAge", "100000d")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    arriving = stream.parquet(lines_dir).select(*REQUIRED_COLUMNS["transaction_detail"], *FILE_COLUMNS)
    query = (
        arriving.writeStream.option("checkpointLocation", f"{store.root}/stream")
        .foreachBatch(sales.merge_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    sales.put_lines_together()
    return sales.sales()
