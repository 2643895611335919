"""Near-duplicate embeddings by sorted projection passes.

In each pass, every vector gets a key of concatenated random hashes (on which
side of a random plane does it lie?), and vectors are sorted by it.  Similar
vectors tend to share a long beginning of their keys, so each is compared
with its neighbours in a bounded window of the order.  Verified pairs of all
passes are united into components.

A pair just at the limit is missed with a fixed, small probability.  The
number of vectors gives the first number of passes; where many vectors point
roughly the same way, their keys share long beginnings and windows reach less
far.  The sorted keys show for each vector how many bits a partner must share
to be in its window, and so how likely all passes miss it.  While that is too
likely for some vectors, further passes follow, or these vectors are compared
with all others once that takes fewer copies.

A window cannot hold all partners in a dense group, but every partner is in
the same component.  Links are therefore counted between all members of a
component, in slices, so no task holds a whole large component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.graph import connected_components
from leadspark.llm.groups import bounds, sliced_groups, whole_groups
from leadspark.llm.storage import stored
from leadspark.operators.ordering import with_position
from leadspark.session import ship_package

SLICE = 1024
#: Vectors on either side of a piece of work that compares crowded vectors with all.
SIDE = 4096
_KEY_BITS = 62


def usable(vector: Column) -> Column:
    """Has components, all of them finite numbers, and not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _bit_agreement(cosine: float) -> float:
    """Probability that two vectors at ``cosine`` lie on the same side of a random plane."""
    return 1 - math.acos(cosine) / math.pi


def passes_needed(n: int, cosine: float, window: int, miss: float) -> int:
    """Passes after which a pair at ``cosine`` shares no window with probability ``miss``.

    The pair meets if its keys agree until about ``window`` vectors are left.
    This holds for vectors that point in all directions, of which each bit
    leaves half.
    """
    bits = max(0.0, math.log2(max(n, 1) / window))
    meet = _bit_agreement(cosine) ** math.ceil(bits)
    return 1 if meet >= 1 else math.ceil(math.log(miss) / math.log(1 - meet))


def _unit_rows(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flat components in double precision, and where each vector starts and ends."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0)
    edges = lists.offsets.to_numpy()
    return lists.values.to_numpy(zero_copy_only=False).astype(np.float64), edges[:-1], edges[1:]


def _units(flat: np.ndarray, starts: np.ndarray, dim: int) -> np.ndarray:
    """The vectors at ``starts`` as rows of length one."""
    rows = flat[starts[:, None] + np.arange(dim)]
    rows = rows / np.abs(rows).max(1, keepdims=True)  # against overflow
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def projection_keys(vectors: DataFrame, passes: range, seed: int = 0) -> DataFrame:
    """``node, dim, pass, key`` for each vector and pass, from ``node, vector``."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(_KEY_BITS, dtype=np.int64)[::-1]
        for batch in batches:
            flat, starts, ends = _unit_rows(batch.column(1))
            node, sizes = batch.column(0).to_numpy(), ends - starts
            for dim in np.unique(sizes):
                at = np.flatnonzero(sizes == dim)
                rows = _units(flat, starts[at], dim)
                for p in passes:
                    planes = np.random.default_rng([seed, p, int(dim)]).normal(size=(dim, _KEY_BITS))
                    keys = (rows @ planes > 0) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[at]), pa.array(np.full(len(at), dim, np.int32)),
                         pa.array(np.full(len(at), p, np.int32)), pa.array(keys)], ["node", "dim", "pass", "key"])
    return vectors.select("node", "vector").mapInArrow(project, "node long, dim int, pass int, key long")


def window_blocks(vectors: DataFrame, passes: range, window: int) -> DataFrame:
    """``node, dim, pass, key, block``: the order of each pass, cut into blocks of ``window``."""
    placed = with_position(projection_keys(vectors, passes), [F.col("key"), F.col("node")], "position", ["dim", "pass"])
    return placed.withColumn("block", F.floor((F.col("position") - 1) / window)).drop("position")


def window_links(blocks: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Pairs ``a, b`` of nodes that connect all verified neighbours of all passes.

    Each vector is compared with its own block and those before and after it.
    """
    met = blocks.select("node", "dim", "pass", F.explode(F.array("block", F.col("block") + 1)).alias("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ("dim", "pass", "block")):
            node = rows.column("node").to_numpy()
            flat, starts, ends = _unit_rows(rows.column("vector"))
            order, edges = bounds(*(rows.column(c).to_numpy() for c in ("dim", "pass", "block")))
            for a, b in zip(edges, edges[1:]):
                at = order[a:b]
                unit = _units(flat, starts[at], ends[at[0]] - starts[at[0]])
                linked = unit @ unit.T >= cosine
                np.fill_diagonal(linked, True)
                label = np.arange(len(at))
                while not np.array_equal(least := np.where(linked, label, len(at)).min(1), label):
                    label = least
                own = np.flatnonzero(label != np.arange(len(at)))
                if len(own):
                    yield pa.RecordBatch.from_arrays([pa.array(node[at[own]]), pa.array(node[at[label[own]]])], ["a", "b"])

    return (met.join(vectors.select("node", "vector"), "node")
            .repartition("dim", "pass", "block").sortWithinPartitions("dim", "pass", "block")
            .mapInArrow(compare, "a long, b long"))


def crowded_links(crowded: DataFrame, n_crowded: int, vectors: DataFrame, n: int, cosine: float) -> DataFrame:
    """Pairs ``a, b`` of nodes that connect all links of ``crowded`` nodes, each compared with all ``vectors``."""
    def sliced(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return rows.select("node", "vector", F.size("vector").alias("dim"), F.lit(own == "row").alias("crowded"),
                           F.pmod(F.xxhash64(F.lit(7), "node"), F.lit(count)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ("dim", "row", "column")):
            node, crowd = rows.column("node").to_numpy(), rows.column("crowded").to_numpy()
            flat, starts, ends = _unit_rows(rows.column("vector"))
            order, edges = bounds(*(rows.column(c).to_numpy() for c in ("dim", "row", "column")))
            for a, b in zip(edges, edges[1:]):
                at = order[a:b]
                unit, up = _units(flat, starts[at], ends[at[0]] - starts[at[0]]), crowd[at]
                linked = unit[up] @ unit[~up].T >= cosine
                linked &= node[at[up]][:, None] != node[at[~up]][None]
                left, right = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
                if not len(left):
                    continue
                linked, label = linked[np.ix_(left, right)], np.arange(len(left))
                while True:
                    reached = np.where(linked, label[:, None], len(left)).min(0)
                    least = np.where(linked, reached, len(left)).min(1)
                    if np.array_equal(least, label):
                        break
                    label = least
                first = node[at[up][left]]
                yield pa.RecordBatch.from_arrays([pa.array(np.append(first, node[at[~up][right]])),
                                                  pa.array(first[np.append(label, reached)])], ["a", "b"])

    rows, columns = math.ceil(n_crowded / SIDE), math.ceil(n / SIDE)
    work = sliced(crowded, "row", rows, "column", columns).unionByName(sliced(vectors, "column", columns, "row", rows))
    return work.repartition("dim", "row", "column").sortWithinPartitions("dim", "row", "column").mapInArrow(compare, "a long, b long")


def log_miss(blocks: DataFrame, cosine: float) -> DataFrame:
    """``node, log_miss``: how likely no pass compares a node with a partner at ``cosine``.

    A partner is compared for certain if its key shares more bits with the
    node's than the nearest keys outside the compared blocks do.
    """
    place = ["dim", "pass", "block"]
    ends = blocks.groupBy(*place).agg(F.min("key").alias("least"), F.max("key").alias("most"))
    before = ends.select("dim", "pass", (F.col("block") + 2).alias("block"), F.col("most").alias("before"))
    after = ends.select("dim", "pass", (F.col("block") - 2).alias("block"), F.col("least").alias("after"))

    def shared_bits(other: str) -> Column:
        differing = F.col("key").bitwiseXOR(F.col(other))
        return F.when(differing == 0, _KEY_BITS).otherwise(_KEY_BITS - F.length(F.bin(differing)))

    needed = F.coalesce(F.greatest(shared_bits("before"), shared_bits("after")) + 1, F.lit(0))
    meet = F.when(needed > _KEY_BITS, 0.0).otherwise(F.pow(F.lit(_bit_agreement(cosine)), needed))
    return (blocks.join(before, place, "left").join(after, place, "left")
            .groupBy("node").agg(F.sum(F.log(F.greatest(1 - meet, F.lit(1e-12)))).alias("log_miss")))


def find_links(vectors: DataFrame, cosine: float, window: int, miss: float) -> DataFrame:
    """Pairs ``a, b`` of nodes that connect all linked vectors.

    A pair at ``cosine`` is missed with probability ``miss`` at most, also in
    a dense group.  Vectors outside the group take part in its further passes,
    because partners may lie at its edge.
    """
    n, limit, done = vectors.count(), math.log(miss), 0
    passes, found, misses = passes_needed(n, cosine, window, miss), [], []
    while True:
        blocks = window_blocks(vectors, range(done, done + passes), window)
        found.append(window_links(blocks, vectors, cosine))
        misses.append(stored(log_miss(blocks, cosine), "vector-misses"))
        done += passes
        crowded = (reduce(DataFrame.union, misses).groupBy("node").agg(F.sum("log_miss").alias("log_miss"))
                   .where(F.col("log_miss") > limit))
        further = done * (limit / F.least("log_miss", F.lit(-1e-9)) - 1)
        n_crowded, more = crowded.agg(F.count("*"), F.percentile_approx(further, 0.9)).first()
        if not n_crowded:
            break
        passes = math.ceil(more)
        if n_crowded / SIDE <= passes:  # fewer copies of the vectors than in further passes
            found.append(crowded_links(vectors.join(crowded, "node"), n_crowded, vectors, n, cosine))
            break
    return reduce(DataFrame.union, found)


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """``node, links``: copies of other vectors of the same root within ``cosine``.

    ``members`` has ``node, root, vector, copies``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ("root", "slice_a", "slice_b")):
            node, copies, own = (rows.column(c).to_numpy() for c in ("node", "copies", "slice"))
            flat, starts, ends = _unit_rows(rows.column("vector"))
            order, edges = bounds(*(rows.column(c).to_numpy() for c in ("root", "slice_a", "slice_b")))
            first, second = rows.column("slice_a").to_numpy(), rows.column("slice_b").to_numpy()
            for a, b in zip(edges, edges[1:]):
                at = order[a:b]
                unit = _units(flat, starts[at], ends[at[0]] - starts[at[0]])
                linked = unit @ unit.T >= cosine
                np.fill_diagonal(linked, False)
                if first[at[0]] != second[at[0]]:  # pairs within a slice are counted with that slice
                    linked &= own[at][:, None] != own[at][None]
                yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(linked @ copies[at])], ["node", "links"])

    work = sliced_groups(members, ["root"], "node", SLICE)
    return work.mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def similar_vectors(table: DataFrame, cosine: float = 0.9, window: int = 128, miss: float = 0.001,
                    vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, in double precision.

    Returns one row per row of ``table``: the id, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (that id is the row's own).  Vectors that are null, empty or zero,
    or hold null or non-finite components, link with nothing; neither do
    vectors of different length.  Other columns are ignored.
    """
    ship_package(table.sparkSession)
    rows = table.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    good = usable(F.col("vector"))
    # Equal vectors are compared once, however many there are.
    distinct = stored(rows.where(good).groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "vectors")
    roots = stored(connected_components(find_links(distinct, cosine, window, miss)), "vector-components")
    links = count_links(distinct.join(roots, "node"), cosine)
    named = (distinct.join(roots, "node", "left").join(links, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    found = named.join(least, "root").select("vector", "component_id",
                                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where(good).join(found, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~good).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(vec_id), "n_links", "component_id",
                                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
