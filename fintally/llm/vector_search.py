"""Nearest neighbours by cosine, searched in balanced posting lists.

Vectors are dealt to the lists of their nearest centroids; one that lies near a
border goes to several lists. The centroids are few enough to stay in memory,
linked to a graph that finds those near a vector. A query reads the lists whose
centroids are not much farther away than the nearest one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fintally.sources.tables import materialize

#: Vectors that the centroids are fitted on, at most; all vectors are indexed.
SAMPLE = 50_000
#: Centroids, at most. With more vectors the lists grow and are cut into parts.
MAX_LISTS = 4096
LIST_SIZE = 250
#: Members of a list that one task compares, and queries, about.
PART_SIZE = 20_000
GRAPH_LINKS = 12
#: Centroids that a walk keeps in view at first.
WALK = 48
#: Centroids that one step of the walk compares, over all vectors that walk together.
COMPARED = 200_000


@dataclass
class CentroidGraph:
    """Unit-length centroids, and for each the nearest others."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 11) -> CentroidGraph:
        """Split the sample in two until no part is larger than its fair share."""
        random, limit = np.random.default_rng(seed), max(1, -(-len(sample) // lists))
        waiting, done = [np.arange(len(sample))], []
        while waiting:
            part = waiting.pop()
            if len(part) <= limit:
                done.append(_unit(sample[part].sum(axis=0, keepdims=True))[0])
                continue
            near = _two_means(sample[part], random)
            waiting += [part[near], part[~near]]
        centroids = np.array(done, np.float32).reshape(-1, sample.shape[1])
        count = min(GRAPH_LINKS, len(centroids) - 1)
        links = np.array([np.argsort(-(centroids @ c), kind="stable")[1:count + 1] for c in centroids], np.int64)
        return cls(centroids, links.reshape(len(centroids), count))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids that a walk over the graph finds for each
        unit vector, nearest first, and their distances."""
        count = len(self.centroids)
        width = min(width, count)
        spread = np.linspace(0, count - 1, width).astype(np.int64)
        best = np.tile(spread, (len(vectors), 1))
        known = np.full((len(vectors), count), np.nan, np.float32)  # no centroid is compared twice
        begin = np.union1d(spread, self.links[spread])
        known[:, begin] = np.einsum("nd,wd->nw", vectors, self.centroids[begin])
        near = known[:, spread]
        walking = np.arange(len(vectors))
        while True:
            start = best[walking]
            seen = np.sort(np.concatenate([start, self.links[start].reshape(len(start), -1)], axis=1), axis=1)
            first = np.diff(seen, axis=1, prepend=-1) > 0
            row, place = np.nonzero(first & np.isnan(known[walking[:, None], seen]))
            new = np.stack([walking[row], seen[row, place]])
            for v, c in np.array_split(new, 4, axis=1):  # in parts, to copy fewer vectors at once
                known[v, c] = np.einsum("pd,pd->p", vectors[v], self.centroids[c])
            cosine = np.where(first, known[walking[:, None], seen], -np.inf)
            order = np.argsort(-cosine, axis=1, kind="stable")[:, :width]
            after = np.take_along_axis(seen, order, axis=1)
            moved = np.take_along_axis(cosine, order, axis=1)
            arrived = (moved <= near[walking] + 1e-7).all()
            best[walking], near[walking] = after, moved
            if arrived:
                return best, np.sqrt(np.maximum(0, 2 - 2 * near))
            walking = walking[(after != start).any(axis=1)]  # the others would find the same again

    def within(self, vectors: np.ndarray, ratio: float, most: int | None) -> list[np.ndarray]:
        """For each unit vector the centroids at most ``ratio`` times as far as its nearest one,
        or the ``most`` nearest of them.

        Without ``most`` the walk is repeated twice as wide for vectors whose farthest
        find still lies inside, so none of them misses a list for want of width.
        """
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(vectors)
        waiting, width = np.arange(len(vectors)), WALK
        while len(waiting):
            wider, step = [], max(1, COMPARED // (width * (GRAPH_LINKS + 1)))
            for start in range(0, len(waiting), step):
                rows = waiting[start:start + step]
                lists, far = self.search(vectors[rows], width)
                inside = far <= ratio * far[:, :1] + 1e-6
                for row, ids, near in zip(rows, lists, inside):
                    found[row] = ids[near][:most]
                if not most and width < len(self.centroids):
                    wider.append(rows[inside[:, -1]])
            waiting, width = np.concatenate(wider) if wider else waiting[:0], 2 * width
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _two_means(vectors: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Halve vectors by their nearer of two means, so that both halves are equal in size."""
    ends = vectors[random.choice(len(vectors), 2, replace=False)]
    for _ in range(8):
        lean = vectors @ (ends[0] - ends[1])
        near = np.zeros(len(vectors), bool)
        near[np.argsort(-lean, kind="stable")[:len(vectors) // 2]] = True
        ends = _unit(np.stack([vectors[near].sum(axis=0), vectors[~near].sum(axis=0)]))
    return near


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` as doubles, without vectors that are NULL, zero or hold a NULL or
    non-finite component. Vectors of another length than most take no part either."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = (table.where(F.coalesce(finite & F.exists(vector_col, lambda x: x != 0), F.lit(False)))
               .select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (usual.n if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors, each times a power of two that brings its largest component near 1.

    No cosine changes by that, not even in its last digit, and neither tiny nor huge vectors lose their length.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", max_replicas: int = 4, replica_ratio: float = 1.1,
                       probe_ratio: float = 1.2) -> DataFrame:
    """The ``k`` nearest other vectors of every query row: ``query_id, rank, vec_id, score``.

    ``is_query`` selects the queries by their column ``id``. The score is the cosine in double
    precision; equal scores go to the smaller id. The search is approximate: a
    neighbour is missed if none of its lists is read. ``replica_ratio`` and
    ``probe_ratio`` say how much farther than the nearest centroid a list may be for a
    vector to be stored in it and for a query to read it. With the given ratios over 0.95 of
    the true neighbours are found even among vectors without any clusters, where a query
    reads about a third of the lists; the more clustered the vectors, the fewer it reads.

    Equal vectors are searched once, as query and as candidate. Each keeps its
    ``k + 1`` smallest ids, which is all that a ranking can show, so a vector that a
    third of the rows share does not fill a list. Long lists are cut into parts
    that different tasks compare with the same queries, and many queries of a list into shares. An empty table, or one
    with a single row, gives no rows.
    """
    spark = table.sparkSession
    vectors = materialize(usable_vectors(table, id_col, vector_col), "vectors")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = materialize(vectors.withColumn("_place", place).where(F.col("_place") <= k + 1)
                           .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct_vectors")
    asked = materialize(vectors.where(is_query), "query_vectors")
    total = distinct.count()
    draw = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = distinct.where(draw < F.lit(SAMPLE / max(1, total))).select("vector").toArrow()
    if not total or not sample.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lists = int(np.clip(total // LIST_SIZE, 1, MAX_LISTS))
    shared = spark.sparkContext.broadcast(
        CentroidGraph.fit(_unit(_scaled(_matrix(sample.column(0).combine_chunks()))).astype(np.float32), lists))
    parts = -(-total * max_replicas // (lists * PART_SIZE))
    shares = asked.count() // (3 * PART_SIZE) + 1  # a list is read by a third of all queries at most, about

    def near_lists(ratio: float, most: int | None = None):
        @F.arrow_udf("array<int>")
        def chosen(column: pa.Array) -> pa.Array:
            unit = _unit(_scaled(_matrix(column))).astype(np.float32)
            return pa.array(shared.value.within(unit, ratio, most), pa.list_(pa.int32()))
        return chosen

    postings = distinct.select("vector", "ids", F.pmod(F.xxhash64("vector"), F.lit(parts)).alias("part"),
                               F.explode(near_lists(replica_ratio, max_replicas)("vector")).alias("list"))
    postings = postings.select("*", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    # a short number stands for the query in all that is found for it
    numbered = materialize(asked.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()),
                           "distinct_queries")
    asking = (numbered.select("query", "vector", F.explode(near_lists(probe_ratio)("vector")).alias("list"))
              .select("query", "vector", "list", F.pmod(F.xxhash64("vector"), F.lit(shares)).cast("int").alias("share"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part")))

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not queries.num_rows or not members.num_rows:
            return pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]).empty_table()
        q, m = (_scaled(_matrix(t.column("vector").combine_chunks())) for t in (queries, members))
        lengths, most = np.linalg.norm(m, axis=1), min(k + 1, len(m))
        places, scores = [], []
        for vector in q:
            score = np.einsum("ij,j->i", m, vector) / (lengths * np.linalg.norm(vector))
            places.append(np.flatnonzero(score >= np.partition(score, -most)[-most]))
            scores.append(score[places[-1]])
        asking_for = np.repeat(np.arange(len(q)), [len(found) for found in places])
        return pa.table({"query": queries.column("query").take(pa.array(asking_for)),
                         "ids": members.column("ids").take(pa.array(np.concatenate(places))),
                         "score": np.concatenate(scores)})

    hits = (asking.groupBy("list", "part", "share").cogroup(postings.groupBy("list", "part", "share"))
            .applyInArrow(compare, "query bigint, ids array<bigint>, score double"))
    ranked = (hits.groupBy("query", "ids").agg(F.max("score").alias("score"))
              .select("query", "score", F.explode("ids").alias("vec_id"))
              .withColumn("_place", F.row_number().over(
                  Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("_place") <= k + 1)
              .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("_place", "vec_id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x.vec_id != F.col("id")), 1, k)
    return (asked.join(numbered, "vector").select("id", "query").join(ranked, "query")
            .select("id", F.posexplode(others).alias("rank", "hit"))
            .select(F.col("id").alias("query_id"), (F.col("rank") + 1).cast("int").alias("rank"),
                    "hit.vec_id", "hit.score"))
