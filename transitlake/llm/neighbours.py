"""Approximate nearest neighbours by learned partitions.

A graph that joins each vector of a sample with its nearest neighbours is cut
into parts of equal size so that few joined vectors are separated. A small
neural network learns which part a vector belongs to. It assigns every stored
vector to its most probable part, and sends a query to several of the most
probable ones, where its inner product with every vector is computed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.frames import staged

#: The index is fitted on at most about this many vectors; all are indexed.
SAMPLE = 8192
GRAPH_DEGREE = 16
#: Parts double as long as each would still hold this many vectors, up to a limit that the sample supports.
ROWS_PER_PART, MOST_PARTS = 2500, 128
#: Queries look into as many parts as hold this share of the neighbours of vectors that the router wasn't trained on.
WANTED_RECALL = 0.95
#: Tasks compare at most about this many vectors with this many queries.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000


def neighbour_graph(vectors: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """For each vector, the numbers of those with the largest inner product."""
    degree = min(degree, len(vectors) - 1)
    out = np.empty((len(vectors), degree), np.int64)
    for at in range(0, len(vectors), 1024):
        near = vectors[at : at + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at : at + 1024] = np.argpartition(-near, degree - 1, axis=1)[:, :degree]
    return out


def halve(graph: np.ndarray, members: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Which members go to the second half. Averaging over neighbours draws joined vectors together; the median cuts."""
    place = np.full(len(graph), -1)
    place[members] = np.arange(len(members))
    near = place[graph[members]]
    here, there = np.repeat(np.arange(len(members)), near.shape[1]), near.ravel()
    here, there = here[there >= 0], there[there >= 0]
    ends, others = np.concatenate([here, there]), np.concatenate([there, here])
    weight = np.bincount(ends, minlength=len(members)) + 1.0
    value = rng.standard_normal(len(members))
    for _ in range(60):
        value = value - np.average(value, weights=weight)
        value = (value + np.bincount(ends, value[others], minlength=len(members))) / weight
        value /= np.abs(value).max() or 1.0
    second = np.zeros(len(members), bool)
    second[np.argsort(value, kind="stable")[len(members) // 2 :]] = True
    return second


def partition(graph: np.ndarray, parts: int, seed: int = 5) -> np.ndarray:
    """Cut a graph into ``parts`` (a power of two) of equal size, by halves."""
    rng, part = np.random.default_rng(seed), np.zeros(len(graph), np.int64)
    made = 1
    while made < parts:
        for p in range(made):
            members = np.flatnonzero(part == p)
            if len(members) > 1:
                part[members[halve(graph, members, rng)]] = p + made
        made *= 2
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part's score for a vector."""

    weights: list[np.ndarray]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        first, shift, second, bias = self.weights
        return np.maximum(_unit(vectors) @ first + shift, 0) @ second + bias


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length 1; the largest component first, so that nothing overflows."""
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def train(vectors: np.ndarray, part: np.ndarray, parts: int, hidden: int = 128, epochs: int = 30, seed: int = 5) -> Router:
    """Fit a router by gradient descent with momentum-scaled steps (Adam) on the cross-entropy."""
    rng, x = np.random.default_rng(seed), _unit(vectors)
    w = [rng.standard_normal((x.shape[1], hidden)) * np.sqrt(2), np.zeros(hidden),
         rng.standard_normal((hidden, parts)) * np.sqrt(1 / hidden), np.zeros(parts)]
    mean, square, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows, step = order[at : at + 256], step + 1
            inner = np.maximum(x[rows] @ w[0] + w[1], 0)
            score = inner @ w[2] + w[3]
            wrong = np.exp(score - score.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(rows)), part[rows]] -= 1
            wrong /= len(rows)
            back = wrong @ w[2].T * (inner > 0)
            for i, g in enumerate([x[rows].T @ back, back.sum(0), inner.T @ wrong, wrong.sum(0)]):
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.01 * (g * g - square[i])
                w[i] -= 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return Router(w)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one other than zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(query: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows with the largest inner product for each query, without the query's own; ties to smaller ids.

    A matrix product finds all that may be among them; their products are then
    summed one by one, which gives equal vectors equal scores.
    """
    found = []
    near = query @ rows.T
    near[query_ids[:, None] == row_ids] = -np.inf
    k_th = np.partition(near, len(row_ids) - k, axis=1)[:, len(row_ids) - k] if len(row_ids) > k else np.full(len(query), -np.inf)
    for i, (q, least) in enumerate(zip(query, k_th)):
        at = np.flatnonzero((near[i] >= least - 1e-9 * max(1.0, abs(least) if np.isfinite(least) else 1.0)) & (near[i] > -np.inf))
        score = (rows[at] * q).sum(axis=1)
        best = np.lexsort((row_ids[at], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": row_ids[at[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return nearest(np.stack(queries["embedding"]), queries["vec_id"].to_numpy(), np.stack(rows["embedding"]), rows["vec_id"].to_numpy(), k)


def parts_needed(vectors: np.ndarray, graph: np.ndarray, router: Router, asked: np.ndarray) -> int:
    """In how many of their most probable parts ``WANTED_RECALL`` of the neighbours of the vectors in ``asked`` lie."""
    order = np.argsort(-router.scores(vectors), axis=1, kind="stable")
    place = np.argsort(order, axis=1)[np.flatnonzero(asked)[:, None], order[graph[asked], 0]]
    return int(np.quantile(place, WANTED_RECALL, method="inverted_cdf")) + 1


def _fit(vectors: DataFrame, total: int) -> tuple[int, int, int, Router | None]:
    """Length of the vectors, number of parts, how many to probe, and the router, from a sample chosen by id.

    There is no router for a single part.
    """
    share = min(1.0, SAMPLE / max(total, 1))
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20)
    sample = [r[0] for r in vectors.where(chosen).select("embedding").collect()] or [r[0] for r in vectors.select("embedding").take(1)]
    size = int(pd.Series(map(len, sample)).mode()[0])
    fit, parts = np.unique(_unit(np.array([v for v in sample if len(v) == size])), axis=0), 1
    while parts < MOST_PARTS and 2 * parts * ROWS_PER_PART <= total and len(fit) >= 64 * parts:
        parts *= 2
    if parts == 1:
        return size, 1, 1, None
    graph, held_out = neighbour_graph(fit), np.random.default_rng(7).random(len(fit)) < 0.25
    router = train(fit[~held_out], partition(graph, parts)[~held_out], parts)
    return size, parts, parts_needed(fit, graph, router, held_out), router


def search(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; ``queries`` says which of them are
    queries. All others and the other queries are candidates. Nearest is the
    largest inner product, in double precision. Unusable vectors take no part,
    nor do those of another length than most have. Rows that repeat an id count
    as one. Without usable vectors, the result is empty.
    """
    usable_rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("is_query"))
    stored = staged(usable_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query")), "vectors")
    total = stored.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, parts, probes, router = _fit(stored, total)

    @F.pandas_udf("array<int>")
    def route(embedding: pd.Series) -> pd.Series:
        """All parts, the most probable first."""
        order = np.argsort(-router.scores(np.stack(embedding)), axis=1, kind="stable") if router else np.zeros((len(embedding), 1), int)
        return pd.Series(list(order))

    routed = staged(stored.where(F.size("embedding") == size).withColumn("parts", route("embedding")), "routed")
    rows = {r[0]: r[1] for r in routed.groupBy(F.col("parts")[0]).count().collect()}
    fewest = np.cumsum(sorted(rows.get(p, 0) for p in range(parts)))
    probes = max(probes, int(np.searchsorted(fewest, k, "right")) + 1)  # always enough candidates, if there are
    asked = routed.where("is_query").select("vec_id", "embedding", F.explode(F.slice("parts", 1, min(probes, parts))).alias("part"))
    asking = {r[0]: r[1] for r in asked.groupBy("part").count().collect()}

    def blocks(counts: dict[int, int], most: int) -> Column:
        """How many blocks the rows of a part are dealt to."""
        return F.element_at(F.array(*[F.lit(-(-max(counts.get(p, 0), 1) // most)) for p in range(parts)]), F.col("part") + 1)

    each = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    row_blocks, query_blocks = blocks(rows, BLOCK_ROWS), blocks(asking, BLOCK_QUERIES)
    keys = ["part", "row_block", "query_block"]
    asked = asked.withColumn("query_block", own(query_blocks)).withColumn("row_block", each(row_blocks))
    candidates = (routed.select("vec_id", "embedding", F.col("parts")[0].alias("part"))
                  .withColumn("row_block", own(row_blocks)).withColumn("query_block", each(query_blocks)))
    found = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        lambda q, c: _search_block(q, c, k), "query_id long, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
