import numpy as np
import pytest

from leadspark.llm import embeddings


@pytest.mark.parametrize("slice_size", [1024, 7])
def test_links_equal_brute_force(spark, monkeypatch, slice_size):
    monkeypatch.setattr(embeddings, "SLICE", slice_size)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres, centres[:10] + rng.normal(0, 0.2, (10, 16)), centres[0] + rng.normal(0, 0.1, (30, 16)),
                              centres[:5], centres[:5] * 3])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")], [1.0] * 15 + [None], [1.0] * 8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    found = {r.vec_id: r for r in embeddings.similar_vectors(table, window=8).collect()}
    assert len(found) == len(rows)

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(vectors))
    for _ in vectors:
        root = np.where(linked, root, len(vectors)).min(1)
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum() - 1, root[i], root[i] == i)
    for i in range(len(odd)):
        assert tuple(found[1000 + i]) == (1000 + i, 0, 1000 + i, True)


@pytest.mark.parametrize("topic_cosine, side", [(0.8, 500), (0.5, 4)])
def test_pairs_in_a_dense_topic_are_found(spark, monkeypatch, topic_cosine, side):
    """Vectors of one topic, all below the limit with each other but for 100 planted pairs."""
    monkeypatch.setattr(embeddings, "SIDE", side)
    rng = np.random.default_rng(0)

    def mixed(base, cosine):
        other = rng.normal(size=(len(base), 64))
        other -= (other * base).sum(1, keepdims=True) * base
        return cosine * base + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)

    topic = mixed(np.repeat(np.eye(1, 64), 2000, 0), np.sqrt(topic_cosine))
    vectors = np.concatenate([topic, mixed(topic[:100], 0.901)])
    linked = vectors @ vectors.T >= 0.9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.similar_vectors(table, window=8).collect()}
    assert [found[i] for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()


def test_more_vectors_need_more_passes():
    assert embeddings.passes_needed(100, 0.9, 128, 0.001) == 1
    assert embeddings.passes_needed(10**5, 0.9, 128, 0.001) < embeddings.passes_needed(10**7, 0.9, 128, 0.001)


def test_no_vectors(spark):
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
