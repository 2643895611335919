"""Small document tables for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with extra columns whose names the operators also use."""
    rows = [(i, t, None, sources[i] if sources else "a", None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.selectExpr("*", "'x' AS id", "'x' AS row", "'x' AS size", "'x' AS hash", "'x' AS node", "'x' AS length")


def prose(n, seed=0, words=60):
    """Made-up texts of random words."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(5, words))) for _ in range(n)]


#: Null, empty and blank texts, ties, other scripts, and one very long text.
ODD = [None, "", " \n\t ", "one", "one", "One  two", "One two", "Ünï çödé 漢字 text", "x " * 60_000, "a" * 50_000]
