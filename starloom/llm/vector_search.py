"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under a leaf. A query
walks the tree best-bin-first: a priority queue holds the branches met so far, and the
most promising one is opened next, until the query has visited as many leaves as a
calibration on the sample found necessary for the wanted recall. Queries and vectors then
meet per leaf in blocks of bounded size, so a crowded leaf is searched by many tasks.

Equal vectors are indexed once, with the smallest ids of their copies: only these can be
among the nearest, and a large group of copies costs no more than one vector.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

BLOCK = 2048


@dataclass
class KMeansTree:
    """Nodes in one array each; a node without children is a leaf."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf_of: np.ndarray
    visits: int = 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector: from the root always to the nearest centre."""
        node = np.zeros(len(vectors), np.int64)
        todo = np.arange(len(vectors))
        while len(todo):
            for at in np.unique(node[todo]):
                rows = todo[node[todo] == at]
                kids = self.children[at]
                if len(kids):
                    c = self.centres[kids]
                    node[rows] = kids[np.argmax(vectors[rows] @ c.T - (c * c).sum(axis=1) / 2, axis=1)]
            todo = todo[[len(self.children[n]) > 0 for n in node[todo]]]
        return self.leaf_of[node]

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        heap = [(0.0, 0)]
        while heap:
            _, at = heapq.heappop(heap)
            kids = self.children[at]
            while len(kids):
                near = self.centres[kids] @ query
                best = int(np.argmax(near))
                for i, kid in enumerate(kids.tolist()):
                    if i != best:
                        heapq.heappush(heap, (-float(near[i]), kid))
                at = int(kids[best])
                kids = self.children[at]
            yield int(self.leaf_of[at])


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(steps):
        near = np.argmax(vectors @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)
        for i in np.unique(near):
            centres[i] = vectors[near == i].mean(axis=0)
    return centres


def fit_tree(sample: np.ndarray, *, branches: int = 8, leaf_size: int = 64, k: int = 20, recall: float = 0.97) -> KMeansTree:
    """Split the sample by k-means until groups have at most ``leaf_size`` vectors, then
    find how many leaves a query must visit to meet ``recall`` of its ``k`` nearest in
    the sample, by brute force over up to 256 of its vectors."""
    rng = np.random.default_rng(7)
    centres, children, leaf_of, groups = [np.zeros(sample.shape[1])], [np.empty(0, np.int64)], [-1], [np.arange(len(sample))]
    leaves, at = 0, 0
    while at < len(centres):
        rows = groups[at]
        split = None
        if len(rows) > leaf_size:
            found = _k_means(sample[rows], min(branches, len(rows)), rng)
            near = np.argmax(sample[rows] @ found.T - (found * found).sum(axis=1) / 2, axis=1)
            used = np.unique(near)
            split = [(found[i], rows[near == i]) for i in used] if len(used) > 1 else None
        if split:
            children[at] = np.arange(len(centres), len(centres) + len(split))
            for centre, part in split:
                centres.append(centre)
                children.append(np.empty(0, np.int64))
                leaf_of.append(-1)
                groups.append(part)
        else:
            leaf_of[at] = leaves
            leaves += 1
        at += 1
    tree = KMeansTree(np.array(centres), children, np.array(leaf_of))
    if len(sample) > 1:
        filed = tree.file(sample)
        asked = rng.choice(len(sample), min(256, len(sample)), replace=False)
        needed = []
        for q in asked:
            near = sample @ sample[q]
            near[q] = -np.inf
            best = np.argsort(-near)[: min(k, len(sample) - 1)]
            order = {leaf: n for n, leaf in enumerate(tree.walk(sample[q]))}
            needed += [order[x] + 1 for x in filed[best].tolist()]
        tree.visits = int(np.quantile(needed, recall, method="higher"))
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 20,
    sample_vectors: int = 20_000,
    recall: float = 0.97,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, itself left out.

    Both tables have an id and a vector column; a query is one of the vectors. Columns:
    ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the inner product in
    double precision; ties go to the smaller id. Fewer than ``k`` candidates give fewer
    rows. Rows whose id or vector is null, and vectors that are zero, of another length
    than the most common one, or hold a null or non-finite component, take no part. A
    repeated id counts as one row per different vector. The tree and the number of
    leaves visited come from at most ``sample_vectors`` vectors drawn by hash; the
    neighbours found are those in the leaves visited.
    """
    usable = F.expr("id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(v, x -> x <> 0)")
    columns = [F.col(id_column).cast("long").alias("id"), F.transform(vector_column, lambda x: x + F.lit(0.0).cast("float")).alias("v")]
    rows = vectors.select(*columns).where(F.coalesce(usable, F.lit(False))).distinct()
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = f"query_id long, rank int, {id_column} long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("v") == length["n"])
    firsts = rows.withColumn("nth", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("nth") <= k + 1)
    classes = materialize(firsts.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("key", F.col("ids")[0]), "vectors")
    asked = queries.select(*columns).where(F.coalesce(usable, F.lit(False))).where(F.size("v") == length["n"]).distinct()
    asked = materialize(asked.join(classes.select("v", "key"), "v").select("id", "key"), "asked")

    drawn = classes.orderBy(F.xxhash64("v")).limit(sample_vectors).select("v").toArrow().column("v").combine_chunks()
    shared = vectors.sparkSession.sparkContext.broadcast(fit_tree(_matrix(drawn), k=k, recall=recall))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array(shared.value.file(_matrix(batch.column("v"))), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("ids"), batch.column("v"), leaves], names=["key", "ids", "v", "leaf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for batch in batches:
            if batch.num_rows:
                paths = [[leaf for leaf, _ in zip(tree.walk(q), range(tree.visits), strict=False)] for q in _matrix(batch.column("v"))]
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("v"), pa.array(paths, pa.list_(pa.int64()))], names=["query", "q", "leaves"])

    kind = classes.schema["v"].dataType.simpleString()
    filed = materialize(classes.select("key", "ids", "v").mapInArrow(file, f"key long, ids array<long>, v {kind}, leaf long"), "filed")
    blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    visited = (
        classes.join(asked.select("key").distinct(), "key", "left_semi")
        .select("key", "v")
        .mapInArrow(visit, f"query long, q {kind}, leaves array<long>")
        .select("query", "q", F.explode("leaves").alias("leaf"))
    )
    visited = materialize(visited, "visited")
    crowds = visited.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("crowds"))
    sizes = F.broadcast(blocks.join(crowds, "leaf"))  # one row per leaf of the fitted tree
    left = visited.join(sizes, "leaf").select(
        "query", "q", "leaf", F.pmod(F.xxhash64("query"), "crowds").alias("crowd"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")
    )
    right = filed.join(sizes, "leaf").select(
        "ids", "v", "leaf", F.explode(F.expr("sequence(0L, crowds - 1)")).alias("crowd"), F.pmod(F.xxhash64("key"), "blocks").alias("block")
    )

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"query": [], "id": [], "score": []})
        scores = np.stack(asking["q"]).astype(np.float64) @ np.stack(there["v"]).astype(np.float64).T
        keep = min(k + 1, scores.shape[1])
        limit = np.partition(scores, -keep, axis=1)[:, -keep]
        of, near = np.nonzero(scores >= limit[:, None])
        ids = there["ids"].to_numpy()[near]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        found = pd.DataFrame(
            {
                "query": np.repeat(asking["query"].to_numpy()[of], sizes),
                "id": np.concatenate(ids),
                "score": np.repeat(scores[of, near], sizes),
            }
        )
        found = found.sort_values(["query", "score", "id"], ascending=[True, False, True])
        return found[found.groupby("query").cumcount() <= k]

    keys = ["leaf", "crowd", "block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query long, id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    near = near.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    lists = near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "id", "score"))).alias("near"))
    found = asked.join(lists.withColumnRenamed("query", "key"), "key").select(
        F.col("id").alias("query_id"), F.expr(f"slice(filter(near, x -> x.id <> id), 1, {k})").alias("near")
    )
    return found.select("query_id", F.posexplode("near").alias("at", "n")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias(id_column), F.col("n.score").alias("score")
    )
