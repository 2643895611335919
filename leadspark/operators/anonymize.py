"""Taking people out of contact rows: pseudonyms for ids, and names out of free text."""

from __future__ import annotations

import hashlib
import hmac
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

REMOVED = "[removed]"


def _folded(text: str) -> str:
    """Text without differences of case, and with every accent after its letter."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())


def _joins(character: str) -> bool:
    """Whether a character next to a name makes it part of a longer word."""
    kind = unicodedata.category(character)
    return kind[0] in "LM" or kind == "Nd"


def _found(folded: str, value: str) -> list[tuple[int, int]]:
    """Where ``value`` stands in a folded text as a word of its own."""
    places, at = [], folded.find(value)
    while at >= 0:
        end = at + len(value)
        if not (at and _joins(folded[at - 1])) and not (end < len(folded) and _joins(folded[end])):
            places.append((at, end))
        at = folded.find(value, at + 1)
    return places


def _origins(text: str) -> list[int]:
    """For each character of the folded text, and its end, where its letter begins in ``text``."""
    origins, start = [], 0
    while start < len(text):
        end = start + 1
        while end < len(text) and unicodedata.combining(text[end]):
            end += 1
        origins += [start] * len(_folded(text[start:end]))
        start = end
    return [*origins, len(text)]


def without_values(text: str | None, values: Sequence[str | None]) -> str | None:
    """``text`` with every occurrence of the values replaced by ``[removed]``.

    Case does not matter, nor whether accented letters are single characters.  An
    occurrence has no letter, digit or accent directly beside it.  Occurrences
    that overlap, such as a name within an address, are replaced together.  All
    other characters stay as they are; null and blank values are ignored.
    """
    if not text:
        return text
    folded = _folded(text)
    places = sorted(p for v in values if v and v.strip() for p in _found(folded, _folded(v.strip())))
    if not places:
        return text
    origins, parts, done, end = _origins(text), [], 0, 0
    for start, stop in places:
        if start >= end:
            parts += [text[done:origins[start]], REMOVED]
        end = max(end, stop)
        done = origins[end]
    return "".join([*parts, text[done:]])


def remove_values(text: str, values: Sequence[str]) -> Column:
    """The column ``text`` without what the row has in the columns ``values``."""
    @F.arrow_udf("string")
    def of(texts: pa.Array, *own: pa.Array) -> pa.Array:
        columns = [texts.to_pylist(), *[v.to_pylist() for v in own]]
        return pa.array([without_values(t, v) for t, *v in zip(*columns)], pa.string())
    return of(F.col(text), *[F.col(v) for v in values])


def pseudonym(name: str, secret: str) -> Column:
    """A keyed hash (HMAC-SHA256) of an id: equal for equal ids, not to be guessed without the secret.

    It is computed in Python so that the secret does not appear in query plans and
    event logs, as a literal in an expression would.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = secret.encode()

    @F.arrow_udf("string")
    def of(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else hmac.new(key, i.encode(), hashlib.sha256).hexdigest()
                         for i in ids.to_pylist()], pa.string())
    return of(F.col(name).cast("string"))
