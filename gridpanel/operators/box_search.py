"""Exact k nearest neighbours of every row by Euclidean distance, over blocks of similar rows.

Median splits, learned from a bounded sample, deal all rows into blocks that are narrow in the dimensions
that vary most.  Every block is described by the smallest box around its rows.  Where nearly all rows share a
value, those that differ get blocks of their own: a single one would stretch the box of an otherwise flat block.

1. Each row is compared with the rest of its own block.  The k-th best distance there bounds the true one.
2. A block whose box lies farther away than that bound holds no nearer row.  The row visits all others.
3. What the visits and the own block found is ranked.

The sample only decides how well blocks fit the data, never the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from gridpanel.session import materialize

#: Rows, about, of a block, as long as MOST_BLOCKS suffice; larger tables get larger blocks.
BLOCK_ROWS, MOST_BLOCKS = 512, 1 << 14
#: Rows from which the splits are learned.
SAMPLE_ROWS = 100_000
#: Visiting rows that meet a block in one task, and distances computed at once.
VISITORS, TOGETHER = 50_000, 1 << 18
#: Rows, about, that one task compares within their blocks.
TASK_ROWS = 100_000
#: A row that would visit more blocks first looks for a closer bound.
FEW_VISITS = 8


def median_splits(sample: np.ndarray, blocks: int) -> list[tuple[int, float, int, int]]:
    """A tree of (dimension, bound, node of the rows up to it, node of the others) for about ``blocks`` leaves.

    Leaves are numbered -1, -2, ...; the root comes first.
    """
    tree, leaves, open_ = [], 0, [(sample, blocks, None, 0)]
    while open_:
        rows, wanted, parent, side = open_.pop()
        cut = None
        if wanted > 1 and len(rows) > 1:
            low, high = np.quantile(rows, [0.05, 0.95], axis=0)
            spread = np.where((high > low).any(), high - low, np.ptp(rows, axis=0))
            dimension = int(spread.argmax())
            values = np.unique(rows[:, dimension])
            if len(values) > 1:
                k = min(int(np.searchsorted(values, np.median(rows[:, dimension]))), len(values) - 2)
                cut = dimension, float(values[k] + values[k + 1]) / 2
        if cut is None:
            leaves += 1
            node = -leaves
        else:
            node = len(tree)
            tree.append((*cut, 0, 0))
            below = rows[:, cut[0]] <= cut[1]
            share = min(max(round(wanted * below.mean()), 1), wanted - 1)
            open_ += [(rows[~below], wanted - share, node, 3), (rows[below], share, node, 2)]
        if parent is not None:
            tree[parent] = (*tree[parent][:side], node, *tree[parent][side + 1:])
    return tree


def leaf_numbers(tree: list[tuple[int, float, int, int]], rows: np.ndarray) -> np.ndarray:
    """The leaf, from 0, that each row belongs to."""
    leaf, open_ = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))] if tree else []
    while open_:
        node, own = open_.pop()
        if node < 0:
            leaf[own] = -node - 1
        elif len(own):
            dimension, bound, low, high = tree[node]
            below = rows[own, dimension] <= bound
            open_ += [(low, own[below]), (high, own[~below])]
    return leaf


def shared_values(sample: np.ndarray) -> np.ndarray:
    """For each dimension the value that at least nine tenths of the rows share, else NaN."""
    low, high = np.quantile(sample, [0.05, 0.95], axis=0, method="nearest")
    return np.where(low == high, low, np.nan)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _slack(decimals: int | None) -> float:
    """How far rounding can move a distance."""
    return 2 * 10.0 ** -(12 if decimals is None else decimals)


def nearest(asking: np.ndarray, rows: np.ndarray, k: int, bounds: np.ndarray, decimals: int | None, same: bool = False):
    """(asking row, row, distance) of the ``k`` nearest rows within ``bounds``; ties go to the earlier row.

    ``same`` says that both are the same rows, which are then not their own neighbours.
    """
    found = []
    step = max(1, TOGETHER // max(1, len(rows)))
    for first in range(0, len(asking), step):
        part = asking[first:first + step]
        squares = np.zeros((len(part), len(rows)))
        for a, b in zip(part.T, rows.T):
            if len(b) and (a == b[0]).all() and (b == b[0]).all():
                continue  # rows of a block often agree in most dimensions
            difference = a[:, None] - b
            difference *= difference
            squares += difference
        if same:
            squares[np.arange(len(part)), np.arange(first, first + len(part))] = np.inf
        slack = _slack(decimals)
        limit = bounds[first:first + step]
        within = squares <= ((limit + slack) ** 2)[:, None]
        if len(rows) > k and np.count_nonzero(within) > 4 * k * len(part):  # the bounds alone leave many to sort
            limit = np.minimum(limit, np.sqrt(np.partition(squares, k - 1, axis=1)[:, k - 1]))
            within = squares <= ((limit + slack) ** 2)[:, None]
        q, r = np.divmod(np.flatnonzero(within), max(1, len(rows)))
        distance = np.sqrt(squares[q, r])
        if decimals is not None:
            distance = np.round(distance, decimals)
        usable = np.isfinite(distance)
        q, r, distance = q[usable], r[usable], distance[usable]
        order = np.lexsort((r, distance, q))
        q, r, distance = q[order], r[order], distance[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[best] + first, r[best], distance[best]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _gaps(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of every row to every box."""
    squares = np.zeros((len(rows), len(low)))
    for x, a, b in zip(rows.T, low.T, high.T):
        gap = np.maximum(a - x[:, None], x[:, None] - b)
        squares += np.maximum(gap, 0) ** 2
    return np.sqrt(squares)


def _reach(rows: np.ndarray, low: np.ndarray, high: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """A distance within which each row surely has ``k`` others, from the far corners of the boxes alone."""
    if (sizes > k).any():  # one block is enough
        low, high, sizes = (c[sizes > k] for c in (low, high, sizes))
    far = np.zeros((len(rows), len(low)))
    for x, a, b in zip(rows.T, low.T, high.T):
        far += np.maximum(x[:, None] - a, b - x[:, None]) ** 2
    far = np.sqrt(far)
    if (sizes > k).any():
        return far.min(axis=1)
    order = np.argsort(far, axis=1)
    enough = np.cumsum(sizes[order], axis=1) > k  # the row itself is one of them
    reach = np.take_along_axis(far, order, axis=1)[np.arange(len(rows)), enough.argmax(axis=1)]
    return np.where(enough.any(axis=1), reach, np.inf)


def k_nearest(df: DataFrame, keys: list[str], features: list[str], k: int = 5, decimals: int | None = 9,
              block_rows: int = BLOCK_ROWS, exact: bool = True) -> DataFrame:
    """(keys..., rank, nb_keys..., distance): the rows of :func:`nearest_lists`, one for each neighbour."""
    lists = nearest_lists(df, keys, features, k, decimals, block_rows, exact)
    return lists.select(*keys, F.posexplode("found").alias("at", "f")).select(
        *keys, (F.col("at") + 1).alias("rank"), *[f"f.nb_{c}" for c in keys], "f.distance")


def nearest_lists(df: DataFrame, keys: list[str], features: list[str], k: int = 5, decimals: int | None = 9,
                  block_rows: int = BLOCK_ROWS, exact: bool = True) -> DataFrame:
    """(keys..., found): the ``k`` nearest other rows of every row as an array of (distance, nb_keys...), nearest first.

    ``keys`` identify a row and ``features`` are finite numbers.  Distances are rounded to ``decimals`` (None: not at all) and
    ranked by the rounded value; ties go to the smaller neighbour keys.  With fewer than ``k`` other rows all
    are returned.  Without ``exact``, only rows whose own block holds fewer than ``k`` others visit further
    blocks: distances stay true, but a neighbour just across a border may be missed.  An oversized block, such as
    one of equal rows, is divided by a hash of the keys.
    """
    spark = df.sparkSession
    rows = materialize(df.select(*keys, F.array(*[F.col(f).cast("double") for f in features]).alias("vector")), "neighbour_rows")
    count = rows.count()
    block_rows = max(block_rows, count // MOST_BLOCKS)
    draw = lambda of, n: np.array(
        of.sample(min(1.0, SAMPLE_ROWS / max(1, n)), seed=7).select("vector").toPandas()["vector"].tolist()).reshape(-1, len(features))
    sample = draw(rows, count)
    shared_value = shared_values(sample) if len(sample) else np.full(len(features), np.nan)
    differs = F.lit(False)
    for i in np.flatnonzero(~np.isnan(shared_value)):
        differs |= F.get("vector", F.lit(int(i))) != float(shared_value[i])
    others = rows.where(differs).count()
    trees = [median_splits(drawn, -(-n // block_rows)) if len(drawn) else []
             for drawn, n in ((draw(rows.where(~differs), count - others), count - others), (draw(rows.where(differs), others), others))]

    def deal(batches):
        for batch in batches:
            vectors = _matrix(pa.chunked_array([batch.column(len(keys))]))
            other = ((vectors != shared_value) & ~np.isnan(shared_value)).any(axis=1)
            leaf = np.zeros(len(vectors), np.int32)
            leaf[~other] = leaf_numbers(trees[0], vectors[~other])
            leaf[other] = leaf_numbers(trees[1], vectors[other]) + len(trees[0]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*keys, "vector", "leaf"])

    dealt = materialize(rows.mapInArrow(deal, StructType([*rows.schema, StructField("leaf", IntegerType())])), "neighbour_rows")
    parts = F.broadcast(dealt.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * block_rows)).alias("parts")))  # a row a leaf
    blocks = dealt.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64(*keys), "parts")).select(*keys, "vector", "leaf", "part")
    edge = lambda of: F.array(*[of(F.get("vector", F.lit(i))) for i in range(len(features))])
    boxes = blocks.groupBy("leaf", "part").agg(edge(F.min).alias("low"), edge(F.max).alias("high"), F.count("*").alias("n")).toPandas()
    low, high = (np.stack(boxes[c]) if len(boxes) else np.zeros((0, len(features))) for c in ("low", "high"))
    sizes, number = boxes["n"].to_numpy(int), {b: i for i, b in enumerate(zip(boxes["leaf"], boxes["part"]))}
    shared = spark.sparkContext.broadcast((low, high, sizes))
    numbers = spark.createDataFrame([(int(a), int(b), i) for (a, b), i in number.items()], "leaf int, part long, block int")
    blocks = materialize(blocks.join(F.broadcast(numbers), ["leaf", "part"]).select("block", *keys, "vector"), "neighbour_blocks")

    kinds = [df.schema[c] for c in keys]
    pair = StructType([StructField("distance", DoubleType()), *[StructField(f"nb_{f.name}", f.dataType) for f in kinds]])

    def found_lists(asked: int, table: pa.Table, q: np.ndarray, r: np.ndarray, distance: np.ndarray) -> pa.ListArray:
        ends = np.searchsorted(q, np.arange(asked + 1)).astype(np.int32)
        pairs = [pa.array(distance), *(table[c].combine_chunks().take(pa.array(r)) for c in keys)]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(pairs, names=pair.names))

    def search(table: pa.Table) -> pa.Table:
        low, high, sizes = shared.value
        table = table.sort_by([(c, "ascending") for c in keys])
        own, block = _matrix(table["vector"]), table["block"][0].as_py()
        q, r, distance = nearest(own, own, k, np.full(len(own), np.inf), decimals, same=True)
        ends = np.searchsorted(q, np.arange(len(own) + 1)).astype(np.int32)
        bounds = np.full(len(own), np.inf)
        full = np.diff(ends) == k
        bounds[full] = distance[ends[1:][full] - 1]
        step = max(1, TOGETHER // max(1, len(low)))
        lone = np.flatnonzero(~full)
        for part in np.split(lone, range(step, len(lone), step)):
            bounds[part] = _reach(own[part], low, high, sizes, k)
        between = np.sqrt((np.maximum(np.maximum(low - high[block], low[block] - high), 0) ** 2).sum(axis=1))
        asking = np.arange(len(own)) if exact else lone
        slack, distances = _slack(decimals), np.sort(between)
        order = asking[np.argsort(bounds[asking], kind="stable")]  # rows of similar bounds consider the same blocks
        near, todo = [(np.zeros(0, int), np.zeros(0, int))], order
        while len(todo):
            reached = np.searchsorted(distances, bounds[todo] + slack, side="right")  # blocks that a row considers
            fit = np.searchsorted(reached * np.arange(1, len(todo) + 1), TOGETHER, side="right")
            part, todo = todo[:max(1, fit)], todo[max(1, fit):]
            limit = bounds[part] + slack
            close = np.flatnonzero(between <= limit.max())
            close = close[close != block]
            gaps = _gaps(own[part], low[close], high[close])
            wide = part[(gaps <= limit[:, None]).sum(axis=1) > FEW_VISITS]
            for some in np.split(wide, range(step, len(wide), step)):
                bounds[some] = np.minimum(bounds[some], _reach(own[some], low, high, sizes, k))
            row, at = np.nonzero(gaps <= (bounds[part] + slack)[:, None])
            near.append((part[row], close[at]))
        row, at = (np.concatenate(c) for c in zip(*near))
        ends_of = np.searchsorted(np.sort(row), np.arange(len(own) + 1)).astype(np.int32)
        visits = pa.ListArray.from_arrays(pa.array(ends_of), pa.array(at[np.argsort(row, kind="stable")].astype(np.int32)))
        return pa.table([*(table[c] for c in keys), table["vector"], pa.array(bounds), found_lists(len(own), table, q, r, distance), visits],
                        names=[*keys, "vector", "bound", "found", "visits"])

    schema = StructType([*kinds, rows.schema["vector"], StructField("bound", DoubleType()), StructField("found", ArrayType(pair)),
                         StructField("visits", ArrayType(IntegerType()))])
    # Few bytes mean much work here, so the number of tasks follows the rows.
    dealt_blocks = blocks.repartition(max(1, count // TASK_ROWS), "block")
    first = materialize(dealt_blocks.groupBy("block").applyInArrow(search, schema), "neighbour_search")
    settled, own = first.where(F.size("visits") == 0), first.where(F.size("visits") > 0)

    visits = first.select(*keys, "vector", "bound", F.explode("visits").alias("block"))
    parts = F.broadcast(first.select(F.explode("visits").alias("block")).groupBy("block").agg(
        F.ceil(F.count("*") / VISITORS).cast("int").alias("parts")))  # a row a block
    visits = visits.join(parts, "block").withColumn("part", F.pmod(F.xxhash64(*keys), "parts").cast("int")).drop("parts")
    visited = blocks.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def visit(asking: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in keys])
        q, r, distance = nearest(_matrix(asking["vector"]), _matrix(table["vector"]), k, asking["bound"].to_numpy(), decimals) \
            if len(asking) else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        found = found_lists(len(asking), table, q, r, distance)
        some = pa.array(np.diff(found.offsets.to_numpy()) > 0)
        return pa.table([*(asking[c] for c in keys), found], names=[*keys, "found"]).filter(some)

    more = visits.groupBy("block", "part").cogroup(visited.groupBy("block", "part")).applyInArrow(
        visit, StructType([*kinds, StructField("found", ArrayType(pair))]))
    best = own.select(*keys, "found").unionByName(more).groupBy(*keys).agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return settled.select(*keys, "found").unionByName(best)
