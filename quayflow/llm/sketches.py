"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A text's sketch holds every hash of five words in a row that falls below a fixed
share of the hash range.  The same shingle is kept or left out everywhere, so sketches
of any two texts can be compared, united or subtracted, and a short text can be found
inside a very long one, which sketches of a fixed size can't do.

Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
#: One in so many hashes is kept.
SCALE = 8


def once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once however often it is used."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def sketch(text: Column, shingle: int = SHINGLE, scale: int = SCALE) -> Column:
    """Sorted distinct hashes kept of a text.

    Words are separated by white space and compared in lower case; fewer than
    ``shingle`` words are one shingle.  A text none of whose hashes is kept is
    represented by the hash of the whole text, so that different short texts do not
    look alike.  A null text counts as an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    highest = -(1 << 63) + (1 << 64) // scale

    def kept(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle, F.lit(0))
        # Past the end get() gives null, which leaves a hash as it is.
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(shingle))))
        return F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < highest)))

    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    return once(once(words, kept), lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(text))))


def likeness(a: Column, b: Column) -> Column:
    """Which share of the smaller text's shingles the other has, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return F.sort_array(F.array_union(a, b))


def written(sketch: Column) -> Column:
    """The sketch as text, 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
