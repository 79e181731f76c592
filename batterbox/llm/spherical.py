"""Near-duplicate embeddings, found with spherical-cap filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.components import connected_components
from batterbox.llm.tables import read_table, store
from batterbox.session import ship_package

MIN_COSINE = 0.95
#: Filters of each vector, the nearest ones, in a table of up to ``FEW_VECTORS``.
FILTERS_PER_VECTOR = 16
FEW_VECTORS = 80_000
#: Power of the table's size by which the filters of each vector grow from there.
#: Filters lie closer in a larger table, so near vectors share a smaller part of theirs.
FILTERS_GROWTH = 0.16
#: Vectors kept in one filter on average, whatever their total number.
VECTORS_PER_FILTER = 200
#: Vectors whose filters are looked up at once, which bounds memory when there are many filters.
LOOKUP_ROWS = 500
#: Vectors of one filter compared in one task; larger filters are split into pairs of blocks.
BLOCK_ROWS = 2_000
SEED = 7


class CapFilters:
    """Directions built as a random product code, whose nearest ones are found without trying them all.

    The space is turned at random and split into equal parts, each with its own
    small code of random directions; a filter is one choice per part.  Its
    product with a vector is the sum of the parts' products, so the nearest
    filters are made of the nearest choices of each part.  Every vector gets the
    same number of filters, however it lies to the code.
    """

    def __init__(self, dimension: int, vectors: int):
        self.kept = int(np.ceil(FILTERS_PER_VECTOR * max(vectors / FEW_VECTORS, 1) ** FILTERS_GROWTH))
        filters = self.kept * max(vectors / VECTORS_PER_FILTER, 20)
        parts = min(dimension, 2 if filters < 1e9 else 3)
        random = np.random.default_rng([SEED, dimension])
        self.turn = np.linalg.qr(random.normal(size=(dimension, dimension)))[0]
        self.slices = np.array_split(np.arange(dimension), parts)
        self.size = int(np.ceil(filters ** (1 / parts)))
        self.codes = []
        for part in self.slices:
            code = random.normal(size=(self.size, len(part)))
            length = np.sqrt(len(part) / dimension)
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) * length)

    def _nearest(self, products: np.ndarray) -> np.ndarray:
        """Columns of the ``kept`` largest products of each row, or all if there are fewer."""
        if products.shape[1] <= self.kept:
            return np.broadcast_to(np.arange(products.shape[1]), products.shape)
        return np.argpartition(products, -self.kept, axis=1)[:, -self.kept :]

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and filter ids: for each unit vector, the filters nearest to it."""
        found = []
        for start in range(0, len(units), LOOKUP_ROWS):
            turned = units[start : start + LOOKUP_ROWS] @ self.turn
            ids, sums = np.zeros((len(turned), 1), np.int64), np.zeros((len(turned), 1))
            for part, code in zip(self.slices, self.codes, strict=True):
                product = turned[:, part] @ code.T
                choice = self._nearest(product)
                reach = sums[:, :, None] + np.take_along_axis(product, choice, 1)[:, None, :]
                named = ids[:, :, None] * self.size + choice[:, None, :]
                reach, named = reach.reshape(len(turned), -1), named.reshape(len(turned), -1)
                best = self._nearest(reach)
                ids, sums = np.take_along_axis(named, best, 1), np.take_along_axis(reach, best, 1)
            found.append(ids)
        ids = np.concatenate(found)
        return np.repeat(np.arange(len(units)), ids.shape[1]), ids.ravel()


def _units(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare_members(group: pd.DataFrame, min_cosine: float = MIN_COSINE) -> pd.DataFrame:
    """Links within one filter, or between two blocks of it: ``node``, ``links``, ``root``.

    ``links`` adds up the copies of the linked vectors, leaving out pairs that an
    earlier common filter counts.  ``root`` is the smallest node reachable here.
    """
    nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    units, current = _units(group["embedding"]), int(group["filter"].iloc[0])
    own, one_block = group["own"].to_numpy(), group["low"].iloc[0] == group["high"].iloc[0]
    # Which earlier filters, shared by at least two members, each member is in.
    rows = np.repeat(np.arange(len(group)), group["filters"].map(len))
    ids = np.concatenate(group["filters"].to_numpy())
    rows, ids = rows[ids < current], ids[ids < current]
    _, ids, members = np.unique(ids, return_inverse=True, return_counts=True)
    column = np.cumsum(members > 1) - 1
    earlier = np.zeros((len(group), max(column.max(initial=0) + 1, 1)), np.float32)
    earlier[rows[members[ids] > 1], column[ids[members[ids] > 1]]] = 1

    links, root, near = np.zeros(len(group), np.int64), nodes.copy(), []
    for start in range(0, len(group), 500):
        strip = slice(start, start + 500)
        linked = np.triu(units[strip] @ units.T >= min_cosine, start + 1)
        if not one_block:
            linked &= own[strip, None] != own
        new = linked & (earlier[strip] @ earlier.T == 0)
        links[strip] += new @ copies
        links += copies[strip] @ new
        near.append(np.stack(np.nonzero(linked)) + [[start], [0]])
    a, b = np.concatenate(near, axis=1)
    while len(a):
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            break
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    linked = (links > 0) | (root != nodes)
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "root": root[linked]})


def _members(classes: DataFrame, vectors: int) -> DataFrame:
    """Every class with the list of its filters."""
    coders: dict[int, CapFilters] = {}

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimension, same in batch.groupby(batch["embedding"].map(len)):
                coder = coders.setdefault(dimension, CapFilters(dimension, vectors))
                rows, ids = coder.passed(_units(same["embedding"]))
                order = np.lexsort((ids, rows))
                ends = np.searchsorted(rows[order], np.arange(1, len(same)))
                yield same.assign(dimension=dimension, filters=np.array([*np.split(ids[order], ends), None], object)[:-1])

    return classes.mapInPandas(
        listed, "node bigint, copies bigint, embedding array<double>, dimension int, filters array<bigint>"
    )


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and groups of embeddings: ``vec_id``, ``n_links``, ``component_id``.

    Vectors with a cosine of ``min_cosine`` or more, in double precision, are
    linked.  Vectors close to each other pass the same filters, so they meet in
    a join on filters, where the cosine is computed.  The filters grow in number
    with the table, which keeps the number of vectors per filter level; so do,
    slowly, the filters of each vector, which keeps the share of links found
    level.  A pair is counted in the first filter its vectors share.

    Equal vectors are compared once and counted with their copies.  A filter
    with many vectors is split into blocks that are compared pair by pair in
    separate tasks, which return counts, not pairs.  Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    typed = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    copies, _ = store(
        typed.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    members, _ = store(_members(copies.select("node", "copies", "embedding"), copies.count()), "vector_filters")

    passed = members.withColumn("filter", F.explode("filters"))
    sizes = passed.groupBy("dimension", "filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = sizes.select("dimension", "filter", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (
        passed.join(blocks, ["dimension", "filter"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    )
    columns = ["node", "copies", "embedding", "filters", "filter", "own", "low", "high"]
    found, _ = store(
        cells.select("dimension", *columns).groupBy("dimension", "filter", "low", "high").applyInPandas(
            lambda group: compare_members(group, min_cosine), "node bigint, links bigint, root bigint"
        ),
        "vector_links",
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = copies.join(links, "node", "left").join(groups, "node", "left").select(
        F.col("embedding").alias("_embedding"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = typed.where(usable).join(classes, F.col("embedding") == F.col("_embedding")).select("vec_id", "n_links", "component_id")
    alone = typed.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and whether it is kept, for every embedding."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
