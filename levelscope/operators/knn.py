"""Exact k-nearest-neighbour search and classification.

MLlib has no k-NN classifier, and comparing every test row with every
training row grows with the product of both sides.  Instead:

1. Training rows that share a feature vector are cut to the ``k`` with the
   smallest keys (only those can ever be chosen); ``row_number() <= k`` gets
   a partial limit before the shuffle, so a heavily repeated vector costs at
   most ``k`` rows per map task.
2. The training rows are dealt to parts of the feature space, cut at medians of
   a sample.  The sample only places the cuts: every row belongs to a part.
3. Each test row is searched for in the part nearest to it.  Its k-th smallest
   distance there bounds the true k-th distance.
4. Where that ball reaches other parts, the row is searched for in those too,
   and keeps the ``k`` nearest of all, ties broken by smaller key.
5. The prediction is the class held by most of the ``k``; a tie in votes goes
   to the alphabetically first class.

A task holds one part and a bounded number of test rows.  It cuts its part into
cells again and compares a test row only with the cells that its ball reaches.

The approximate mode shrinks the ball of step 4 by ``approx_reach``, visiting
fewer parts at the price of missing neighbours near the ball's rim.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levelscope.session import checkpointed, share_library, task_count

#: Distances are counted in units of 1e-9, so that rounding errors break no tie.
UNITS = 1e9
#: The bound of a row that has not been searched for yet.
UNBOUNDED = 2**63 - 1
#: Cells of a part, parts at most (more rows make larger parts), and rows of the
#: sample for each part.
PART_CELLS, MAX_PARTS, PART_SAMPLE = 16, 1024, 64
#: Test rows that one task searches for; a part with more is copied to several tasks.
TASK_ROWS = 20_000


def _nearest(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("_qid").orderBy("_d", "_tid")
    return cands.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)


def vote(nearest: DataFrame) -> DataFrame:
    """(_qid, prediction): the class most neighbours hold, ties to the
    alphabetically first."""
    votes = nearest.groupBy("_qid", "_tlab").agg(F.count(F.lit(1)).alias("_votes"))
    w = Window.partitionBy("_qid").orderBy(F.col("_votes").desc(), F.col("_tlab").asc())
    return (votes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("_qid", F.col("_tlab").alias("prediction")))


# ------------------------------------------------------- cuts of the feature space


def _cuts(points: np.ndarray, size: int) -> tuple | None:
    """(feature, value, cuts below the value, other cuts), near the median of the
    widest feature that varies; None for at most ``size`` or equal points."""
    if len(points) <= size:
        return None
    for feature in np.argsort(-points.std(axis=0)):
        column = np.sort(points[:, feature])
        value = column[len(column) // 2]
        if value == column[0]:
            above = np.searchsorted(column, value, "right")
            if above == len(column):
                continue
            value = column[above]
        below = points[:, feature] < value
        return feature, value, _cuts(points[below], size), _cuts(points[~below], size)
    return None


def _pieces(cuts: tuple | None, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` of ``points`` by piece, always in the same order of pieces."""
    if cuts is None:
        yield rows
        return
    feature, value, lower, upper = cuts
    below = points[rows, feature] < value
    yield from _pieces(lower, points, rows[below])
    yield from _pieces(upper, points, rows[~below])


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box from ``low`` to ``high``."""
    total = np.zeros((len(points), len(low)))
    for f in range(points.shape[1]):
        x = points[:, f, None]
        gap = np.maximum(np.maximum(low[:, f] - x, x - high[:, f]), 0)
        total += gap * gap
    return total


def _blocks(n: int, size: int = 1024) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n, size))


# --------------------------------------------------------------- search in a part


def _candidates(train: np.ndarray, asked: np.ndarray, radius: np.ndarray, k: int,
                per_cell: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asked``, row of ``train``) that hold the ``k`` nearest rows
    within ``radius``, and a few more."""
    middle = train.mean(axis=0)
    train, asked = train - middle, asked - middle
    train_squares, asked_squares = (train * train).sum(axis=1), (asked * asked).sum(axis=1)
    # what rounding can add to a squared distance taken from a product
    error = 1e-14 * (train_squares.max() + asked_squares.max())
    cells = [c for c in _pieces(_cuts(train, per_cell), train, np.arange(len(train))) if len(c)]
    gaps = _gaps(asked, np.array([train[c].min(axis=0) for c in cells]),
                 np.array([train[c].max(axis=0) for c in cells]))
    own = gaps.argmin(axis=1)
    limit = radius * radius + error
    best = np.full((len(asked), k), np.inf)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def visit(cell: np.ndarray, rows: np.ndarray) -> None:
        squares = asked[rows] @ (-2 * train[cell].T) + train_squares[cell] + asked_squares[rows, None]
        near = (squares <= limit[rows, None]).any(axis=1)
        rows, squares = rows[near], squares[near]
        best[rows] = np.partition(np.hstack([best[rows], squares]), k - 1, axis=1)[:, :k]
        kth = np.sqrt(np.maximum(best[rows].max(axis=1), 0)) + 2 / UNITS
        limit[rows] = np.minimum(limit[rows], kth * kth + 2 * error)
        i, j = np.nonzero(squares <= limit[rows, None])
        found.append((rows[i], cell[j]))

    for first in (True, False):  # the own cell gives a limit that spares most others
        for c, cell in enumerate(cells):
            wanted = own == c if first else (own != c) & (gaps[:, c] <= limit)
            rows = np.flatnonzero(wanted)
            for block in _blocks(len(rows)):
                visit(cell, rows[block])
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _search_part(weights: np.ndarray, k: int, per_cell: int, low: np.ndarray, high: np.ndarray,
                 reach: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The search for the test rows of one task in the part that it holds.

    Each comes back with its neighbours there (``_near``), their k-th distance
    (``_bound``) and the other parts (``_others``) within ``reach`` times that."""
    columns = [f"_x{f}" for f in range(len(weights))]

    def search(asked: pa.Table, train: pa.Table) -> pa.Table:
        train = train.take(pc.sort_indices(train, [("_tid", "ascending")]))
        q, t = (np.column_stack([side[c].to_numpy() for c in columns]) for side in (asked, train))
        bound = asked["_bound"].to_numpy()
        i, j = _candidates(t * weights, q * weights, (bound + 2.0) / UNITS, k, per_cell)
        squares = np.zeros(len(i))
        for f, weight in enumerate(weights):
            apart = (q[i, f] - t[j, f]) * weight
            squares += apart * apart
        distance = np.floor(np.sqrt(squares) * UNITS + 0.5).astype(np.int64)
        order = np.lexsort((j, distance, i))
        order = order[distance[order] <= bound[i[order]]]
        order = order[np.arange(len(order)) - np.searchsorted(i[order], i[order]) < k]
        i, j, distance = i[order], j[order], distance[order]
        ends = np.searchsorted(i, np.arange(len(q) + 1))
        full = np.diff(ends) == k
        bound = bound.copy()
        bound[full] = distance[ends[1:][full] - 1]

        others, n_others = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        radius = (bound + 1.0) / UNITS * reach
        own = asked["_part"].to_numpy()
        for block in _blocks(len(q)):
            reached = _gaps(q[block] * weights, low, high) <= (radius[block] ** 2)[:, None]
            reached[np.arange(len(reached)), own[block]] = False
            others.append(np.nonzero(reached)[1])
            n_others.append(reached.sum(axis=1))
        near = train.select(["_tid", "_tlab"]).take(pa.array(j)).combine_chunks()
        near = pa.StructArray.from_arrays(
            [pa.array(distance), *[_one_array(near[c]) for c in ("_tid", "_tlab")]],
            ["_d", "_tid", "_tlab"])
        return pa.table({
            "_qid": asked["_qid"], **{c: asked[c] for c in columns}, "_bound": pa.array(bound),
            "_near": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), near),
            "_others": pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.concatenate(n_others)), pa.int32()),
                pa.array(np.concatenate(others), pa.int32()))})

    return search


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


# ------------------------------------------------------------------- whole search


def nearest_neighbours(train: DataFrame, test: DataFrame, features: list[str], key: str = "id",
                       label: str = "difficulty", k: int = 8, per_cell: int = 256,
                       exact: bool = True, weights: list[float] | None = None,
                       approx_reach: float = 0.75, train_key: str | None = None) -> DataFrame:
    """The ``k`` nearest ``train`` rows of every ``test`` row by Euclidean
    distance over ``features``: (_qid, _tid, _tlab, _d, _rn) with the keys of
    both rows, the neighbour's label, the distance in units of 1e-9 and the
    neighbour's place, 1 being nearest.

    ``weights`` scales each feature's difference, so the distance over
    standardised features is that of the raw values with weights ``1 / sd``.
    Distances of the same count of units are equal, and the smaller key wins.
    Rows without a value for a feature of some weight neither vote nor get
    neighbours.  ``train_key`` is the key of ``train`` where it has another name
    than that of ``test``.  ``per_cell`` is the number of training rows that are compared
    at once.
    """
    spark = train.sparkSession
    share_library(spark)
    w_f = [1.0] * len(features) if weights is None else [float(x) for x in weights]
    # without a feature that varies, all rows are equally far
    used = [(f, w) for f, w in zip(features, w_f) if w] or [(features[0], 0.0)]
    scale = np.array([w for _, w in used])
    columns = [f"_x{i}" for i in range(len(used))]
    vector = [F.col(f).cast("double").alias(c) for (f, _), c in zip(used, columns)]

    # 1. at most k training rows per distinct vector
    tr = train.select(F.col(train_key or key).alias("_tid"), F.col(label).alias("_tlab"), *vector).dropna(subset=columns)
    w = Window.partitionBy(*columns).orderBy("_tid")
    tr = checkpointed(tr.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn"))
    n_train = tr.count()
    if n_train == 0:
        raise ValueError("k-NN needs at least one training row")

    # 2. parts, and the box that the training rows of each fill
    parts = min(MAX_PARTS, -(-n_train // (PART_CELLS * per_cell)))
    share = min(1.0, parts * PART_SAMPLE / n_train)
    sample = tr.select(*columns).sample(share, seed=1).toPandas().to_numpy() * scale
    cuts = _cuts(sample, PART_SAMPLE) if parts > 1 else None

    def part_of(*values: pd.Series) -> pd.Series:
        points = np.column_stack(values) * scale
        part = np.zeros(len(points), np.int32)
        for number, rows in enumerate(_pieces(cuts, points, np.arange(len(points)))):
            part[rows] = number
        return pd.Series(part)

    tr = checkpointed(tr.withColumn("_part", _column_function(part_of)(*columns)))
    boxes = tr.groupBy("_part").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(c).alias(f"low{c}") for c in columns],
        *[F.max(c).alias(f"high{c}") for c in columns]).toPandas()
    # nothing reaches the box of a part without rows
    low, high = np.full((2, boxes["_part"].max() + 1, len(columns)), np.inf)
    low[boxes["_part"]] = boxes[[f"low{c}" for c in columns]].to_numpy() * scale
    high[boxes["_part"]] = boxes[[f"high{c}" for c in columns]].to_numpy() * scale
    # a part with fewer than k rows gives no bound
    enough = boxes["_part"][boxes["n"] >= min(k, boxes["n"].max())].to_numpy()

    def nearest_part(*values: pd.Series) -> pd.Series:
        points = np.column_stack(values) * scale
        return pd.Series(np.concatenate([
            enough[_gaps(points[block], low[enough], high[enough]).argmin(axis=1)]
            for block in _blocks(len(points))]).astype(np.int32))

    asked = checkpointed(test.select(F.col(key).alias("_qid"), *vector).dropna(subset=columns)
                         .withColumns({"_part": _column_function(nearest_part)(*columns),
                                       "_bound": F.lit(UNBOUNDED)}))
    tasks = max(task_count(spark), len(boxes))
    fields = {f.name: f.dataType.simpleString() for f in tr.schema}
    schema = (f"_qid {asked.schema['_qid'].dataType.simpleString()}, "
              + "".join(f"{c} double, " for c in columns) + "_bound long, _near array<struct<_d: long, "
              f"_tid: {fields['_tid']}, _tlab: {fields['_tlab']}>>, _others array<int>")

    def search(rows: DataFrame) -> DataFrame:
        """``rows`` with their neighbours in the part they name."""
        copies = F.broadcast(rows.groupBy("_part").agg(  # one row per part
            F.ceil(F.count(F.lit(1)) / TASK_ROWS).cast("int").alias("_copies")))
        dealt = rows.join(copies, "_part").withColumn(
            "_copy", F.floor(F.rand(1) * F.col("_copies")).cast("int")).drop("_copies")
        held = tr.join(copies, "_part").withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).drop("_copies")
        by = ["_part", "_copy"]
        return dealt.repartition(tasks, *by).groupBy(*by).cogroup(
            held.repartition(tasks, *by).groupBy(*by)).applyInArrow(
                _search_part(scale, k, per_cell, low, high, 1.0 if exact else approx_reach), schema)

    # 3. the nearest part, then 4. the others that the ball reaches
    first = checkpointed(search(asked))
    further = first.select("_qid", *columns, "_bound", F.explode("_others").alias("_part"))
    found = first.select("_qid", "_near").unionByName(search(further).select("_qid", "_near"))
    return _nearest(found.select("_qid", F.inline("_near")), k).select("_qid", "_tid", "_tlab", "_d", "_rn")


def _column_function(function: Callable[..., pd.Series]) -> Callable:
    return F.pandas_udf(function, "int")


def distinct_vectors(rows: DataFrame, features: list[str], key: str = "_vector") -> DataFrame:
    """The distinct values of ``features`` with a number in ``key``: one search
    serves all rows that share them."""
    return checkpointed(rows.select(*features).distinct().withColumn(key, F.monotonically_increasing_id()))


def knn_classify(train: DataFrame, test: DataFrame, features: list[str], key: str = "id",
                 label: str = "difficulty", k: int = 8, **search) -> DataFrame:
    """(key, label, prediction): ``label`` of every ``test`` row predicted by
    the majority of its ``k`` nearest ``train`` rows.  ``search`` holds the
    other settings of ``nearest_neighbours``."""
    asked = distinct_vectors(test, features, key)
    pred = vote(nearest_neighbours(train, asked, features, key, label, k, **search))
    return (test.select(key, label, *features)
            .join(asked.withColumnRenamed(key, "_qid").join(pred, "_qid"), features)
            .select(key, label, "prediction"))


def vote_by_neighbours(nearest: DataFrame, max_k: int) -> DataFrame:
    """(_qid, k, prediction) for every k from 1 to ``max_k``: the vote of the k
    nearest rows, or of all where there are fewer.

    One search serves every k: the labels of a row's neighbours, at most
    ``max_k`` of them, are held in order, and each k counts a prefix."""
    labels = nearest.groupBy("_qid").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_rn", "_tlab"))), lambda n: n["_tlab"]).alias("_l"))
    first = labels.select("_qid", "_l", F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k")) \
        .withColumn("_l", F.slice("_l", 1, F.col("k")))
    counted = F.transform(F.array_sort(F.array_distinct("_l")), lambda c, i: F.struct(
        F.size(F.filter("_l", lambda x: x == c)).alias("votes"), (-i).alias("place"),
        c.alias("label")))
    return first.select("_qid", "k", F.array_max(counted)["label"].alias("prediction"))
