"""Document fingerprints by winnowing, in Spark's own functions.

The text's words are hashed in runs of `gram` words. Of every `window` runs in a row the
smallest hash is chosen, the rightmost one on ties, together with its position. Any
passage of gram + window - 1 words that two texts share therefore leaves at least one
common hash in both fingerprints, wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 4
_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1
_HASH_MASK = 0xFFFFFFFF


def words(text: Column) -> Column:
    """Lower-cased words of a text; a null, empty or blank text gives one empty word."""
    return F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")


def grams(found: Column, gram: int = GRAM) -> Column:
    """One number per run of words: its hash above, the distance of its position from the last possible one below.

    The smaller of two numbers has the smaller hash or, for equal hashes, the later position.
    A text with fewer than `gram` words is one run.
    """
    runs = F.sequence(F.lit(0), F.greatest(F.size(found) - gram, F.lit(0)))
    hashed = lambda i: F.xxhash64(*[F.get(found, i + j) for j in range(gram)]).bitwiseAND(F.lit(_HASH_MASK))
    return F.transform(runs, lambda i: hashed(i) * F.lit(1 << _POSITION_BITS) + (F.lit(_LAST_POSITION) - i))


def chosen(numbers: Column, window: int = WINDOW) -> Column:
    """The smallest number of every `window` neighbours, each once, in text order."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(numbers) - window, F.lit(0)))
    # least() passes over the nulls past the end of a short text.
    return F.array_distinct(F.transform(starts, lambda i: F.least(*[F.get(numbers, i + j) for j in range(window)])))


def hashes(selected: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(selected, lambda x: F.shiftright(x, _POSITION_BITS)))


def positions(selected: Column) -> Column:
    """The word position of every chosen run, in the fingerprint's order."""
    return F.transform(selected, lambda x: F.lit(_LAST_POSITION) - x.bitwiseAND(F.lit(_LAST_POSITION)))


def digest(selected: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits, equal for equal fingerprints."""
    half = lambda seed: F.lpad(F.hex(F.xxhash64(F.lit(seed), selected)), 16, "0")
    return F.concat(half(1), half(2))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, from 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def with_fingerprint(df, text: str = "text", into: str = "fingerprint", gram: int = GRAM, window: int = WINDOW):
    """Add column `into`: an array of numbers holding hash and position, see hashes() and positions().

    Every row keeps its other columns. Rows with a null, empty or blank text get the
    fingerprint of one empty word. Equal texts have equal fingerprints.
    """
    step = f"__{into}_step"
    # Each array is a column of its own, so that it is computed once however often it is read.
    df = df.withColumn(step, words(F.col(text))).withColumn(step, grams(F.col(step), gram))
    return df.withColumn(into, chosen(F.col(step), window)).drop(step)
