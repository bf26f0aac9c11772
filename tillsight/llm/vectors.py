"""Approximate nearest neighbours by cross-polytope hashing.

A hash table turns unit vectors with its own pseudo-random rotation (sign flips and fast Hadamard
transforms) and stores each under the signed axis nearest to it. A query looks into the cells
of the axes nearest to its own rotated vector, in every table, and all candidates found there are
ranked by their exact Euclidean distance.

How many tables there must be, and how many of their cells a query must probe, depends on how far
apart neighbours lie, so it is measured: on a bounded sample, the cheapest choice that reaches the
wanted recall is taken. All rows are indexed. Equal vectors are searched once.

The measured choice does not hold for a query far from all others: its neighbours may lie in any cell. Queries that
find too few rows, or only rows farther away than the choice holds for, are searched again in all cells of one table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import keep

MAX_TABLES = 4
ROTATIONS = 3
RECALL = 0.97
FAR_RECALL = 0.9
SAMPLE_ROWS = 4000
SAMPLE_QUERIES = 200
# Rows of one block of a cell; larger cells are searched in several blocks.
ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 2_000
PAIRS_AT_A_TIME = 100_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-random rotation of each row, padded to a power of two."""
    rows, size = vectors.shape
    width = 1 << max(1, math.ceil(math.log2(size)))
    turned = np.zeros((rows, width))
    turned[:, :size] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (ROTATIONS, width))
    for flips in signs:
        turned *= flips
        step = 1
        while step < width:
            halves = turned.reshape(rows, -1, 2, step)
            turned = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), axis=2)
            turned = turned.reshape(rows, width)
            step *= 2
    return turned


def axes_by_nearness(vectors: np.ndarray, table: int) -> np.ndarray:
    """For each row the signed axes of the table, nearest first."""
    turned = rotate(vectors, table)
    return np.argsort(-np.concatenate((turned, -turned), axis=1), axis=1, kind="stable")


def nearest_axis(vectors: np.ndarray, table: int) -> np.ndarray:
    turned = rotate(vectors, table)
    return np.concatenate((turned, -turned), axis=1).argmax(axis=1)


def _nearest(queries: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, exact distance) of the ``count`` nearest rows of each query and of all that tie
    with the last of them, in order of query."""
    norms = (rows**2).sum(axis=1)
    squares = norms - 2 * queries @ rows.T
    last = np.partition(squares, min(count, len(rows)) - 1, axis=1)[:, min(count, len(rows)) - 1]
    rounding = 1e-12 * (norms.max() + (queries**2).sum(axis=1))
    asked, found = np.nonzero(squares <= (last + rounding)[:, None])
    distances = np.zeros(len(asked))
    for at in range(0, len(asked), PAIRS_AT_A_TIME):
        part = slice(at, at + PAIRS_AT_A_TIME)
        distances[part] = np.sqrt(((rows[found[part]] - queries[asked[part]]) ** 2).sum(axis=1))
    return asked, found, distances


def tables_and_probes(sample: np.ndarray, neighbours: int, recall: float, max_tables: int) -> tuple[int, int, float]:
    """The number of tables, and of cells to probe in each, that finds the wanted share of the true
    nearest neighbours among the sample's rows with the fewest probes in all; and the distance up to which that
    holds: of all neighbours beyond it too few are found, or the sample has none."""
    if len(sample) < 2:
        return 1, 1, 0.0
    queries = sample[:SAMPLE_QUERIES]
    asked, found, distance = _nearest(queries, sample, neighbours + 1)
    asked, found, distance = asked[distance > 0], found[distance > 0], distance[distance > 0]
    if not len(asked):
        return 1, 1, 0.0
    best, choices = np.full(len(asked), np.iinfo(np.int64).max), []
    for table in range(max_tables):
        order = axes_by_nearness(queries, table).argsort(axis=1)
        best = np.minimum(best, order[asked, nearest_axis(sample, table)[found]])
        probes = int(np.sort(best)[math.ceil(recall * len(best)) - 1]) + 1
        choices.append(((table + 1) * probes, table + 1, probes, best))
    _, tables, probes, best = min(choices, key=lambda choice: choice[:3])
    farthest_first = np.argsort(-distance, kind="stable")
    share = np.cumsum(best[farthest_first] < probes) / np.arange(1, len(best) + 1)
    weak = np.flatnonzero(share[neighbours:] < FAR_RECALL) + neighbours
    covered = farthest_first[weak[-1] + 1 :] if weak.size else farthest_first
    return tables, probes, float(distance[covered[0]]) if covered.size else 0.0


def usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector array<double>) of the rows that take part: not null, all components finite, not
    all zero."""
    made = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    # NaN counts as larger than infinity here.
    least, most, infinity = F.array_min("vector"), F.array_max("vector"), F.lit(float("inf"))
    return made.where((least > -infinity) & (most < infinity) & ((least != 0) | (most != 0))).where(
        ~F.exists("vector", F.isnull)
    )


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search(
    vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
    neighbours: int = 10, recall: float = RECALL, max_tables: int = MAX_TABLES,
) -> DataFrame:
    """(query_id, rank, id column, score): the nearest found rows of ``vectors`` for each row of
    ``queries``, without the row of the query's own id; ties go to the smaller id.

    Both tables hold ``id_column`` and ``vector``. Only vectors of the length that is most frequent in
    ``vectors`` take part. An empty table gives an empty result.
    """
    rows, size = usable(vectors, id_column, vector), F.size("vector")
    sizes = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return _empty(vectors, id_column)
    rows, asked = rows.where(size == sizes["size"]), keep(usable(queries, id_column, vector).where(size == sizes["size"]))
    found = neighbours + 1  # the query's own row may be among them
    # Hashes go first, so that sorting seldom compares whole vectors.
    same = (F.xxhash64("vector").alias("hash"), "vector")
    first = Window.partitionBy("hash", "vector").orderBy("id")
    classes = keep(
        rows.select("id", *same).withColumn("at", F.row_number().over(first)).where(F.col("at") <= found)
        .groupBy("hash", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).drop("hash")
    )
    asked_classes = keep(asked.groupBy("vector").agg(F.min("id").alias("asked")))

    sample = classes.orderBy(F.xxhash64("vector"), F.col("ids")[0]).limit(SAMPLE_ROWS).select("vector").toArrow()
    sample_rows = _matrix(sample["vector"])
    tables, probes, reach = tables_and_probes(sample_rows, neighbours, recall, max_tables)
    axes = 2 * rotate(sample_rows[:1], 0).shape[1]

    def cells_of(side: pa.RecordBatch, per_table: int, in_tables: int) -> np.ndarray:
        matrix = _matrix(side.column("vector"))
        if per_table == 1:
            return np.stack([nearest_axis(matrix, t) + t * axes for t in range(in_tables)], axis=1)
        return np.concatenate([axes_by_nearness(matrix, t)[:, :per_table] + t * axes for t in range(in_tables)], axis=1)

    def count_cells(side: DataFrame, per_table: int, in_tables: int) -> dict[int, int]:
        """Rows per cell; there are never more cells than tables times signed axes."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(tables * axes, np.int64)
            for batch in batches:
                total += np.bincount(cells_of(batch, per_table, in_tables).ravel(), minlength=len(total))
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

        counted = side.select("vector").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        return {r["cell"]: r["n"] for r in counted.collect()}

    def blocks_of(side: DataFrame, per_table: int, in_tables: int, most: int) -> dict[int, int]:
        """How many blocks of at most ``most`` rows each cell has."""
        return {cell: max(1, math.ceil(n / most)) for cell, n in count_cells(side, per_table, in_tables).items()}

    def deal(
        side: DataFrame, per_table: int, in_tables: int, own: dict[int, int], other: dict[int, int], is_row: bool
    ) -> DataFrame:
        """Each vector once per block that it meets: it belongs to one of its own side's blocks
        of a cell and meets all blocks of the other side's."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, blocks = [], []
                for i, cells in enumerate(cells_of(batch, per_table, in_tables).tolist()):
                    for cell in cells:
                        mine = i % own.get(cell, 1)
                        for theirs in range(other.get(cell, 1)):
                            at.append(i)
                            pair = (mine, theirs) if is_row else (theirs, mine)
                            blocks.append(cell << 40 | pair[0] << 20 | pair[1])
                dealt = batch.take(pa.array(at, pa.int64()))
                yield pa.record_batch([pa.array(blocks, pa.int64()), *dealt.columns], ["block", *batch.schema.names])

        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in side.schema)
        return side.mapInArrow(run, f"block long, {types}")

    def rank(rows: pa.Table, asked: pa.Table) -> pa.Table:
        """The nearest ids of a block's rows for each of its queries; equal vectors bring all their ids."""
        names = asked["asked"].combine_chunks()
        if not rows.num_rows or not asked.num_rows:
            return pa.table({"asked": names[:0], "id": names[:0], "score": pa.array([], pa.float64())})
        lists, matrix = rows["ids"].combine_chunks(), _matrix(rows["vector"])
        ids, sizes = lists.flatten(), lists.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        id_order = ids.to_numpy(zero_copy_only=False).argsort(kind="stable").argsort()
        parts = []
        for at in range(0, asked.num_rows, 256):
            query, row, score = _nearest(_matrix(asked["vector"].slice(at, 256)), matrix, found)
            copies = sizes[row]
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            query, score, place = np.repeat(query, copies), np.repeat(score, copies), np.repeat(starts[row], copies) + nth
            order = np.lexsort((id_order[place], score, query))
            query, score, place = query[order], score[order], place[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < found
            parts.append((query[best] + at, place[best], score[best]))
        query, place, score = (np.concatenate(column) for column in zip(*parts))
        return pa.table({"asked": names.take(pa.array(query)), "id": ids.take(pa.array(place)), "score": pa.array(score)})

    id_type = vectors.schema[id_column].dataType.simpleString()
    order = ("score", "id")
    row_blocks = blocks_of(classes, 1, tables, ROWS_PER_BLOCK)

    def nearest_in_cells(asking: DataFrame, probes: int, in_tables: int) -> DataFrame:
        """(asked, id, score): the nearest rows that ``asking`` meets in the ``probes`` nearest cells of each table."""
        ask_blocks = blocks_of(asking, probes, in_tables, QUERIES_PER_BLOCK)
        hits = (
            deal(classes, 1, in_tables, row_blocks, ask_blocks, True).groupBy("block")
            .cogroup(deal(asking, probes, in_tables, ask_blocks, row_blocks, False).groupBy("block"))
            .applyInArrow(rank, f"asked {id_type}, id {id_type}, score double")
            .groupBy("asked", "id").agg(F.min("score").alias("score"))
        )
        best = hits.withColumn("at", F.row_number().over(Window.partitionBy("asked").orderBy(*order)))
        return keep(best.where(F.col("at") <= found).drop("at"))

    best = nearest_in_cells(asked_classes, probes, tables)
    enough = min(found, rows.limit(found).count())
    met = best.groupBy("asked").agg(F.count("*").alias("met"), F.max("score").alias("farthest"))
    isolated = (F.coalesce("met", F.lit(0)) < enough) | (F.col("farthest") > reach)
    isolated = keep(asked_classes.join(met, "asked", "left").where(isolated).select("vector", "asked"))
    if probes < axes and not isolated.isEmpty():
        best = best.join(isolated, "asked", "left_anti").unionByName(nearest_in_cells(isolated, axes, 1))
    named = asked.join(asked_classes, "vector").select(F.col("id").alias("query_id"), "asked")
    ranked = named.join(best, "asked").where("query_id <> id")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_column), "score")


def _empty(vectors: DataFrame, id_column: str) -> DataFrame:
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"query_id {id_type}, rank int, `{id_column}` {id_type}, score double"
    return vectors.sparkSession.createDataFrame([], schema)
