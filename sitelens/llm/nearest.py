"""Exact top-k search by inner product with a pivot-distance index.

**Distances.**  With M the greatest length of a vector, x becomes x' = (x, sqrt(M^2 - |x|^2))
and a query q' = (q, 0).  All x' have length M, so |q' - x'|^2 = |q|^2 + M^2 - 2 q.x: the
highest products are the smallest distances, and the triangle inequality holds.

**Index.**  Every vector is keyed by its nearest pivot and its distance from it, and
the vectors are sorted by this key and cut into annuli, each one row of a table.
An annulus is at most ``MAX_ANNULI``-th of all vectors or ``ANNULUS`` of them, so the list
of their borders is bounded and every task can have it.  A vector that fills
half of the table only fills many annuli.

**Search.**  A query is at least as far from an annulus as from the ring that it
lies in.  Each query first visits its nearest annuli; its k-th best score so far
then bounds how far better ones can be, and it visits all others within that
distance.  Nothing is estimated: what is left out cannot be among the first k.

**Long vectors.**  Doubles don't hold the products of very long vectors exactly, so these
have no place in the index.  They are compared with all others in blocks, by whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.tables import read_text_table
from sitelens.session import staged

SCALE = 1024
PIVOTS = 64
ANNULUS = 1024
MAX_ANNULI = 1 << 16
FIRST_ANNULI = 4
QUERIES = 1024
#: Doubles hold all products up to this squared length exactly; longer vectors are compared by whole numbers.
MAX_SQUARE = float(1 << 53)
#: Parts that blocks of vectors are dealt to where all are compared with all queries.
PARTS = 32
#: Allowance for rounded distances, as a share of M.
SLACK = 1e-6

INDEX = "pivot int, near double, far double, n int, ids array<long>, vectors array<double>"


def whole_numbers(embedding: Column) -> Column:
    """floor(SCALE * x) of each component, or null if the vector is null or has one that is null or not finite."""
    sound = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("double")))


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the places of its k best scores, ties to smaller ids, without its own id."""
    none = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    scores[own[:, None] == ids[None, :]] = none
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
    else:
        least = np.full(len(scores), none)
    for i, row in enumerate(scores):
        at = np.flatnonzero((row >= least[i]) & (row > none))
        yield i, at[np.lexsort((ids[at], -row[at]))[:k]]


def _products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers of any size; those beyond 64 bits become the largest or smallest number."""
    most = np.iinfo(np.int64).max
    whole = lambda a: np.where(np.abs(a) < most, a, 0).astype(np.int64) + np.where(a >= most, most, 0) - np.where(
        a <= -most, most, 0)
    # Sums of 64-bit numbers wrap around, so one that fits in the end is right whatever came between.
    exact, about = whole(q) @ whole(v).T, q @ v.T
    return np.where(np.abs(about) < most, exact, np.where(about > 0, most, -most))


def _blocks(rows: DataFrame, ids: str, vectors: str) -> DataFrame:
    """Rows (id, v) put together to blocks with all their ids and all their components."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, QUERIES) for i in range(0, batch.num_rows, QUERIES)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"].to_numpy()], pa.list_(pa.int64())),
                     pa.array([part["v"].flatten().to_numpy()], pa.list_(pa.float64()))], [ids, vectors])

    return rows.select("id", "v").mapInArrow(packed, f"{ids} array<long>, {vectors} array<double>")

def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest products of every query with the other rows.

    Ties go to the smaller id.  Vectors with fewer components count as filled up with zeros.
    Scores and components beyond 64 bits become the largest or smallest such number.
    Rows with a query's own id are no candidates for it.
    """
    sound = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).where("v is not null and id is not null")
    squared = sound.withColumn("square", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    points = staged(squared.withColumn("short", F.col("square") < MAX_SQUARE), "nearest")
    stats = points.agg(F.max(F.when(F.col("short"), F.col("square"))).alias("top"), F.max(F.size("v")).alias("width"),
                       F.count_if("short").alias("n"), F.count_if(~F.col("short")).alias("long")).first()
    top, width, n = stats.top or 0.0, max(1, stats.width or 0), stats.n
    every = points.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
    padded = every.where("short")
    chosen = padded.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").collect()
    pivots = np.array([r.v for r in chosen], float).reshape(-1, width)
    lifts = np.sqrt(np.maximum(0, top - (pivots ** 2).sum(1)))
    slack = SLACK * (np.sqrt(top) + 1)
    annulus = max(ANNULUS, -(-n // MAX_ANNULI))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"], batch.num_rows)
            lift = np.sqrt(np.maximum(0, top - (v ** 2).sum(1)))
            apart = np.sqrt(np.maximum(0, 2 * top - 2 * (v @ pivots.T + lift[:, None] * lifts)))
            nearest = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["v"], pa.array(nearest, pa.int32()), pa.array(apart.min(1))],
                ["id", "v", "pivot", "distance"])

    def annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(pivot)) + 1).tolist(), len(pivot)]
            for start, end in ((s, min(s + annulus, b)) for a, b in zip(cuts, cuts[1:]) for s in range(a, b, annulus)):
                yield pa.RecordBatch.from_pylist([{
                    "pivot": pivot[start], "near": distance[start], "far": distance[end - 1], "n": end - start,
                    "ids": batch["id"][start:end].to_numpy(), "vectors": batch["v"][start:end].flatten().to_numpy(),
                }], pa.schema([("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("n", pa.int32()),
                               ("ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.float64()))]))

    order = ["pivot", "distance", "id"]
    index = staged(padded.select("id", "v").mapInArrow(keyed, "id long, v array<double>, pivot int, distance double")
                   .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(annuli, INDEX)
                   .withColumn("annulus", F.monotonically_increasing_id()), "nearest")
    borders = index.select("annulus", "pivot", "near", "far").toArrow()
    names, ring = borders["annulus"].to_numpy(), borders["pivot"].to_numpy()
    near, far = borders["near"].to_numpy(), borders["far"].to_numpy()

    def visits(first: bool):
        """Blocks of queries with each annulus that one of them has to visit."""
        def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, QUERIES) for i in range(0, batch.num_rows, QUERIES)):
                    q, least = _matrix(part["v"], part.num_rows), part["least"].to_numpy(zero_copy_only=False)
                    square = (q ** 2).sum(1)
                    away = np.sqrt(np.maximum(0, square[:, None] + top - 2 * q @ pivots.T))[:, ring]
                    bound = np.maximum(0, np.maximum(away - far, near - away))
                    rank = bound.argsort(1, kind="stable").argsort(1)
                    if first:
                        wanted = rank < FIRST_ANNULI
                    else:
                        reach = np.sqrt(np.maximum(0, square + top - 2 * np.nan_to_num(least, nan=-top)))
                        wanted = (rank >= FIRST_ANNULI) & (bound <= reach[:, None] + slack)
                    for j in np.flatnonzero(wanted.any(0)):
                        some = wanted[:, j]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([names[j]]), pa.array([part["id"].to_numpy()[some]], pa.list_(pa.int64())),
                             pa.array([q[some].ravel()], pa.list_(pa.float64()))], ["annulus", "own", "q"])

        return planned

    def scored(products):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    own, ids, q, v = (batch[c][i].values.to_numpy() for c in ("own", "ids", "q", "vectors"))
                    scores = products(q.reshape(-1, width), v.reshape(-1, width))
                    kept = [(own[j], ids[at], scores[j, at]) for j, at in _best(scores, ids, own, k)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([a for a, _, _ in kept], [len(b) for _, b, _ in kept]).astype(np.int64)),
                         pa.array(np.concatenate([b for _, b, _ in kept])),
                         pa.array(np.concatenate([c for _, _, c in kept]).astype(np.int64))],
                        ["query_id", "vec_id", "score"])

        return score

    found = "query_id long, vec_id long, score long"

    def compare(queries: DataFrame, others: DataFrame) -> DataFrame:
        """The k best of ``others`` for each query, block by block."""
        asking = _blocks(queries, "own", "q").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        asked = _blocks(others, "ids", "vectors").withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(PARTS)).cast("int"))
        return asking.join(asked, "part").select("own", "q", "ids", "vectors").mapInArrow(scored(_products), found)

    def search(queries: DataFrame, first: bool) -> DataFrame:
        plan = queries.mapInArrow(visits(first), "annulus long, own array<long>, q array<double>")
        return (plan.join(index.select("annulus", "ids", "vectors"), "annulus").select("own", "q", "ids", "vectors")
                .mapInArrow(scored(lambda q, v: q @ v.T), found))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    queries = padded.where("asks").select("id", "v").dropDuplicates(["id"])
    nearby = staged(ranked(search(queries.withColumn("least", F.lit(None).cast("double")), True)), "nearest")
    least = nearby.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    further = search(queries.join(least, "id", "left"), False)
    hits = nearby.drop("rank").unionByName(further)
    if stats.long:
        asks = every.where("asks").dropDuplicates(["id"])
        hits = (hits.unionByName(compare(asks, every.where(~F.col("short"))))
                .unionByName(compare(asks.where(~F.col("short")), padded)))
    return ranked(hits).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest products of every hundredth embedding with all others."""
    return top_k(read_text_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
