"""The dataset manifest against a recursive version on small tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from leadspark.llm.manifest import build_manifest, folded_root, hex_text, leaf_digest, proof_digest
from llm.helpers import ODD, documents

COLUMNS = ["doc_id", "text", "source"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_tree(leaves, arity):
    """Root, and per leaf the siblings on its way up, left to right."""
    proofs, at, nodes = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
        for leaf, place in enumerate(at):
            run = runs[place // arity]
            proofs[leaf] += "".join(run[:place % arity] + run[place % arity + 1:])
            at[leaf] = place // arity
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], proofs


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_equals_the_recursive_version(spark, arity):
    texts = (ODD[:8] * 5)[:37]
    sources = [[None, "", "b", "é", "a"][min(i % 9, 4)] for i in range(37)]  # one group holds half of the rows
    docs = documents(spark, texts, sources)
    found = {r.doc_id: r for r in build_manifest(docs.repartition(5), COLUMNS, arity=arity, keep=["id"]).select(
        "doc_id", "id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        hex_text(proof_digest(F.col("proof"))).alias("proof"),
        hex_text(folded_root(F.col("leaf"), F.col("proof"))).alias("folded")).collect()}
    groups = sorted(set(sources), key=lambda s: (s is not None, (s or "").encode()))
    leaves = [digest(field(i) + field(t) + field(s)) for i, (t, s) in enumerate(zip(texts, sources))]
    trees = [slow_tree([leaf for leaf, s in zip(leaves, sources) if s == g], arity) for g in groups]
    root, above = slow_tree([t[0] for t in trees], arity)
    for g, (subroot, proofs), upper in zip(groups, trees, above):
        for i, proof in zip([i for i, s in enumerate(sources) if s == g], proofs):
            assert tuple(found[i]) == (i, "x", leaves[i], subroot, root, digest(proof + upper), root)
    assert len(found) == 37


def test_a_changed_document_does_not_fold_to_the_root(spark):
    docs = documents(spark, ["a\nb", "c", "d", "e"])
    found = build_manifest(docs.withColumn("now", leaf_digest(F.col("doc_id"), F.replace("text", F.lit("\n"), F.lit("")))),
                           ["doc_id", "text"], keep=["now"])
    same = {r.doc_id: r.same for r in found.select("doc_id", (folded_root(F.col("now"), F.col("proof")) == F.col("root")).alias("same")).collect()}
    assert same == {0: False, 1: True, 2: True, 3: True}


def test_repeated_rows_single_rows_and_nothing(spark):
    def manifest(rows):
        return build_manifest(spark.createDataFrame(rows, "doc_id long, source string, text string"), ["doc_id", "text"]).collect()

    rows = [(1, "a", "x"), (1, "a", "y"), (1, "a", "x"), (None, None, None)]
    found = manifest(rows)
    assert len(found) == 4 and {r.root for r in found} == {r.root for r in manifest(rows[::-1])} and len({r.root for r in found}) == 1
    alone = manifest(rows[:1])
    assert alone[0].leaf == alone[0].subroot == alone[0].root and alone[0].proof == []
    assert manifest([]) == []
