"""A tamper-evident manifest of a dataset: a Merkle tree over its documents.

Each document is a leaf.  The leaves of a group (a source) form a tree of their
own, and the roots of the groups form the tree whose root stands for the whole
dataset.  A document's proof holds the digests that, folded with its own,
give that root: anyone with the root can check one document without the rest.

Levels are built by equijoins.  A node of slot ``s`` in its run finds its
siblings at computed places in the same level, one join per slot offset; the
node in slot zero then emits the parent.  Proofs are handed down from the
roots: a node's proof is its own siblings, followed by its parent's proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.storage import stored
from leadspark.operators.ordering import with_position

_PROOF = "array<struct<before:binary,after:binary>>"
#: The only node left of its tree: it has no left sibling, and would have a right one otherwise.
_ALONE = "place = 0 AND after = X''"


def hex_text(digest: Column) -> Column:
    """Digests joined end to end, as lower-case hexadecimal text."""
    return F.lower(F.hex(digest))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def leaf_digest(*values: Column) -> Column:
    """Digest of a document: each value's length in bytes, a colon and the value; null is a dash."""
    texts = [v.cast("string") for v in values]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                              for t in texts]))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``before`` and ``after``: the digests of a node's siblings to its left and right."""
    slot, nothing = F.pmod("place", F.lit(arity)), F.lit(b"")
    found = nodes
    for shift in range(1, arity):
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"s{shift}"))
        wanted = F.col("place") - slot + F.pmod(slot + shift, F.lit(arity))
        found = found.join(other, (F.col("tree") == F.col("_tree")) & (wanted == F.col("_place")), "left").drop("_tree", "_place")
    # Counted from the node itself, slot k of its run is (k - slot) shifts away.
    shifts = F.array(nothing, *[F.coalesce(f"s{s}", nothing) for s in range(1, arity)])
    at = [F.get(shifts, F.pmod(F.lit(k) - slot, F.lit(arity)).cast("int")) for k in range(arity)]
    before = F.concat(*[F.when(slot > k, at[k]).otherwise(nothing) for k in range(arity)])
    after = F.concat(*[F.when(slot < k, at[k]).otherwise(nothing) for k in range(arity)])
    return found.select(*nodes.columns, before.alias("before"), after.alias("after"))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of all trees, from leaves up; a tree has no nodes above its root."""
    largest = 1 + (leaves.agg(F.max("place")).first()[0] or 0)
    levels = [stored(_with_siblings(leaves, arity), "manifest-level")]
    while largest > 1:
        largest = -(-largest // arity)
        parent = _digest(F.concat(hex_text(F.col("digest")), hex_text(F.col("after"))))
        first = levels[-1].where(~F.expr(_ALONE) & (F.pmod("place", F.lit(arity)) == 0))
        nodes = first.select("tree", F.floor(F.col("place") / arity).alias("place"), parent.alias("digest"))
        levels.append(stored(_with_siblings(nodes, arity), "manifest-level"))
    return levels


def _hand_down(levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``proof`` and the other columns of ``roots`` (one row per tree)."""
    passed = [c for c in roots.columns if c != "tree"]
    above = None
    for level in reversed(levels):
        found = level.where(_ALONE).join(roots, "tree")
        if above is not None:
            up = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), *passed)
            below = level.where(f"NOT ({_ALONE})").join(
                up, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / arity) == F.col("_place")))
            proof = F.concat(F.array(F.struct("before", "after")), "proof")
            found = below.withColumn("proof", proof).select(*found.columns).unionAll(found)
        above = found
    return above


def build_manifest(docs: DataFrame, columns: Sequence[str], doc_id: str = "doc_id", group: str = "source",
                   arity: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: the id, ``keep``, ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``.

    A leaf covers the values of ``columns``, in that order.  Within a group,
    leaves are ordered by id; while more than one node is left, every ``arity``
    consecutive ones (the last run may be shorter) are hashed into one.  Groups
    are ordered by name, null first, and hashed in the same way.

    Null ids come last, and rows that share an id are ordered by their digests, so
    the root does not depend on the order of the input.  Null and empty values
    differ.  An empty table has no rows and no root.  Digests are binary; each
    entry of ``proof`` holds those to the left and right of a node, joined.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null sorts first, also before ''
    leaves = stored(docs.select(F.col(doc_id).alias("id"), F.struct(*keep, F.lit(0)).alias("kept"), named.alias("tree"),
                                leaf_digest(*[F.col(c) for c in columns]).alias("digest")), "leaves")
    placed = with_position(leaves, [F.col("id").asc_nulls_last(), F.col("digest")], group=["tree"])
    levels = _levels(placed.withColumn("place", F.col("position") - 1).drop("position"), arity)

    subroots = levels[0].where(_ALONE).select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.unionAll(level.where(_ALONE).select("tree", "digest"))
    ordered = with_position(subroots.withColumnRenamed("tree", "name"), [F.col("name")])
    top = _levels(ordered.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("place"), "digest", "name"), arity)
    root = top[-1].select("tree", F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    roots = stored(_hand_down(top, root, arity).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "roots")
    return _hand_down(levels, roots, arity).select(
        F.col("id").alias(doc_id), *[F.col("kept")[c].alias(c) for c in keep],
        F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give; the dataset's root if the document is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: _digest(
        F.concat(hex_text(step["before"]), hex_text(node), hex_text(step["after"]))))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf's level up, left to right."""
    return _digest(F.array_join(F.transform(proof, lambda s: F.concat(hex_text(s["before"]), hex_text(s["after"]))), ""))
