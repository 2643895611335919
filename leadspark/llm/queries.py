"""Ready-made jobs over the text tables of a data folder.

Each takes ``(spark, folder)`` and returns one row per document (or piece,
vector or conversation).  Which rows a model may learn from is fixed by a
checksum of the document id, so its results can be judged on the others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm import (decontamination, embeddings, exact_dedup, language_model, mixing, packing, quality,
                           resampling, rows, shards, simhash, token_counts, tokens)
from leadspark.sources.tables import read_table

#: Texts that score lower are treated as bad.
QUALITY_THRESHOLD = 0.3
#: Closes every document in a packed sequence.
END_ID = 2
SEQUENCE_LENGTH = 1024


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds by checksum of the id as text; ids that are null have none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model learnt from all folds but the first."""
    return quality.train_quality_model(docs, labels.where(_fold() != 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; the first fold is held out."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    scored = quality.with_quality(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one exactly, white space aside, and which row stays."""
    docs = rows.with_row_key(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = exact_dedup.exact_duplicates(docs, doc_id=rows.KEY)
    return found.select(F.col(f"{rows.KEY}.id").alias("doc_id"), F.col("keep_id.id").alias("keep_id"),
                        "group_size", "kept", "text_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with sources weighted 1, 2, 3, ... takes each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), weights=(1.0, 2.0, 3.0), ceiling=3)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens."""
    pieces = tokens.token_pieces(read_table(spark, folder, "documents"), tokenizer_file(), END_ID, SEQUENCE_LENGTH)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"], SEQUENCE_LENGTH)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document; the model learns from all folds but the second."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold() == 1, F.lit(False))
    model = language_model.train_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token count of each document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed token matrices."""
    return shards.token_shards(read_table(spark, folder, "documents"), tokenizer_file(), END_ID, SEQUENCE_LENGTH)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return embeddings.similar_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which tenth of the documents to take so that their words resemble those of the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                               percent=10, min_words=20)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = rows.with_row_key(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"), length=10, key=rows.KEY)
    n_hit = decontamination.words_hit(F.col("spans"))
    return found.select(F.col(f"{rows.KEY}.id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
