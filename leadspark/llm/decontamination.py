"""Finding and removing passages of test collections in training texts.

The windows of all test items (runs of a fixed number of words) are hashed
into a set that every task holds.  Each window of each document is looked up
there; a hit is verified by comparing the words themselves, so equal hashes of
different words do no harm.  Documents or just the words inside hits can
then be removed.

All steps are DataFrame expressions: texts are read once, do not leave their
tasks, and one small row per document, with its hits, is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm import rows
from leadspark.llm.storage import stored

#: What is no letter or digit in ASCII parts words; characters of other scripts are parts of words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WITHIN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bytes of window words that a task may hold; more windows are looked up in several passes.
SET_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, _BETWEEN + "+"), "")


def _hash_at(words: str, start: Column, length: int) -> Column:
    """Hash of ``length`` words from ``start``, counted from 0."""
    return F.xxhash64(*[F.get(words, start + i) for i in range(length)])


def item_windows(items: DataFrame, length: int, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Distinct windows of the test items: ``hash``, ``size``, ``window`` (words) and ``items`` (ids).

    An item with fewer than ``length`` words, but not none, is one window.
    """
    split = items.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where("size(words) > 0")
    last = F.greatest(F.size("words") - length, F.lit(0))
    windows = split.select("item", F.explode(F.sequence(F.lit(0), last)).alias("start"), "words").select(
        "item", F.slice("words", F.col("start") + 1, length).alias("window"))
    return (windows.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
            .select(_hash_of("window", length).alias("hash"), F.size("window").alias("size"), "window", "items"))


def _hash_of(window: str, length: int) -> Column:
    sizes = range(1, length + 1)
    return F.coalesce(*[F.when(F.size(window) == n, _hash_at(window, F.lit(0), n)) for n in sizes])


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10, text: str = "text", key: str = "doc_id",
                  item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Look up every window of every document among those of the test items.

    ``key`` must be unique (see ``rows.with_row_key``).  Returns one row per
    document: the key, ``n_words``, ``spans`` (first word, and the word after the
    last, of each stretch covered by hits, in order) and ``items`` (ids of the
    items with windows in the document, as text, sorted).  Null texts and texts
    without words have no hits; nor does anything if there are no items.
    Items without an id count as hits, but are not listed.
    """
    windows = stored(item_windows(items, length, item_text, item_id), "test-windows")
    about = windows.agg(F.sum(F.octet_length(F.concat_ws(" ", "window")) + F.octet_length(F.concat_ws(" ", "items")) + 64),
                        F.collect_set("size")).first()
    sizes, passes = sorted(about[1]) or [length], 1 + int(about[0] or 0) // SET_BYTES

    split = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    n = F.size("words")
    # Position -1 stands for the document itself, so that it has a row without hits, too.
    starts = split.select("key", n.alias("n"), "words", F.explode(F.sequence(F.lit(-1), F.greatest(n - sizes[0], F.lit(-1)))).alias("start"))
    looked = F.array(*[F.struct(F.lit(s).alias("size"), _hash_at("words", F.col("start"), s).alias("hash")) for s in sizes])
    if len(sizes) == 1:
        tried = starts.select("*", F.lit(sizes[0]).alias("size"), _hash_at("words", F.col("start"), sizes[0]).alias("hash"))
    else:
        tried = starts.select("*", F.inline(F.when(F.col("start") < 0, F.slice(looked, 1, 1)).otherwise(looked)))

    def hits(part: int) -> DataFrame:
        known = windows if passes == 1 else windows.where(F.pmod("hash", F.lit(passes)) == part)
        known = known.select(F.col("hash").alias("_hash"), F.col("size").alias("_size"), "window", "items")
        same = ((F.col("hash") == F.col("_hash")) & (F.col("size") == F.col("_size"))
                & (F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n"))
                & (F.slice("words", F.greatest(F.col("start"), F.lit(0)) + 1, F.col("size")) == F.col("window")))
        found = tried.join(F.broadcast(known), same, "left")  # at most SET_BYTES of words
        return found.where((F.col("start") < 0) | F.col("window").isNotNull()).select(
            "key", "n", F.when(F.col("start") >= 0, F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("hit"), "items")

    found = hits(0)
    for part in range(1, passes):
        found = found.unionAll(hits(part))
    grouped = found.groupBy("key").agg(F.max("n").alias("n_words"), F.collect_set("hit").alias("hits"),
                                       F.collect_set("items").alias("lists"))
    return grouped.select(F.col("key").alias(key), "n_words", _joined(F.array_sort("hits")).alias("spans"),
                          F.array_sort(F.array_distinct(F.flatten("lists"))).alias("items"))


def _joined(hits: Column) -> Column:
    """Ordered, possibly overlapping stretches as separate ones."""
    def add(spans: Column, hit: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
        return (F.when(last.isNull() | (hit["start"] > last["end"]), F.concat(spans, F.array(hit)))
                .otherwise(F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(grown))))
    return F.aggregate(hits, F.array().cast("array<struct<start:int,end:int>>"), add)


def words_hit(spans: Column) -> Column:
    """Number of words inside spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and what parts each from the next word."""
    text = F.coalesce(text, F.lit(""))
    pieces = F.regexp_extract_all(text, F.lit(f"({_WITHIN}+{_BETWEEN}*)"))
    before = F.regexp_extract(text, f"^{_BETWEEN}*", 0)
    edges = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    kept = F.transform(edges, lambda start, i: F.slice(
        pieces, start + 1, F.coalesce(F.get(spans, i)["start"], F.size(pieces)) - start))
    return F.concat(before, F.array_join(F.flatten(kept), ""))


def decontaminate(docs: DataFrame, items: DataFrame, remove: str = "documents", length: int = 10,
                  text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without passages of the test items.

    ``remove`` is ``documents`` (leave out every document with a hit) or ``spans``
    (cut the words of hits out of the text, and leave the rest as it is).  All
    columns are kept, whatever their names; documents without a hit, also those
    with null or empty texts and repeated rows, stay as they are.
    """
    key = rows.unused(docs, rows.KEY)
    keyed = rows.with_row_key(docs, doc_id, key)
    found = find_passages(keyed, items, length, text, key).where(F.size("spans") > 0)
    found = stored(found.select(rows.place(key).alias("_place"), F.col("spans").alias("_spans")), "passages")
    match = rows.place(key) == found["_place"]
    if remove == "documents":
        return keyed.join(found, match, "left_anti").select(*docs.columns)
    cut = F.when(found["_spans"].isNull(), keyed[text]).otherwise(_without_spans(keyed[text], found["_spans"]))
    return keyed.join(found, match, "left").select(*[cut.alias(c) if c == text else keyed[c] for c in docs.columns])
