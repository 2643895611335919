"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on, with the columns of ``docs``; the last returns the place of every piece in
the packed sequences.  Stages are meant to be written as Parquet and read
again in between, which ``run`` does in the shared folder.

Null texts count as empty; documents without words are judged, compared and
packed like others.  Of equal or nearly equal documents the one with the smallest
id stays, null ids last, then the one that comes first in the input; repeated ids
are different rows.  Empty tables give empty tables.  Columns may have any names
besides those of documents, and all of them go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm import exact_dedup, mixing, packing, quality, queries, rows, simhash, tokens
from leadspark.llm.storage import stored
from leadspark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier takes for bad."""
    score = rows.unused(docs, "_quality")
    model = queries.quality_model(docs, read_table(spark, folder, "labels"))
    scored = quality.with_quality(docs, model, name=score)
    return scored.where(F.col(score) >= queries.QUALITY_THRESHOLD).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    key = rows.unused(docs, rows.KEY)
    keyed = rows.with_row_key(docs, key=key)
    found = exact_dedup.exact_duplicates(keyed, doc_id=key)
    return rows.only_rows(keyed, found.where("kept"), key)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    key = rows.unused(docs, rows.KEY)
    keyed = rows.with_row_key(docs, key=key)
    found = simhash.near_duplicates(keyed, doc_id=key, shingle=3, max_bits=2)
    return rows.only_rows(keyed, found.where(F.col(key) == F.col("component_id")), key)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of words."""
    key, copy = rows.unused(docs, rows.KEY), rows.unused(docs, "_copy")
    keyed = rows.with_row_key(docs, key=key)
    taken = (mixing.mix_sources(keyed, doc_id=key, draw_by="doc_id").where("copies > 0")
             .select(rows.place(key).alias("place"), F.explode(F.sequence(F.lit(1), "copies")).alias(copy)))
    return keyed.join(taken, rows.place(key) == taken["place"]).select(*[keyed[c] for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 1024 tokens."""
    pieces = tokens.token_pieces(docs, queries.tokenizer_file(), queries.END_ID, queries.SEQUENCE_LENGTH)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"], queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
