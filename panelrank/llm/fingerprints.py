"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every run of five words is hashed once.  The top bits of the hash choose one of
128 bins and the smallest hash of a bin stands for it.  An empty bin borrows the
value of another one, chosen by an order of the bins that is random for each bin
but the same for all documents.  Eight low-order bits per bin are kept, so equal
bins can also agree by chance, which the likeness corrects for.

Everything is column expressions: it runs where the text is, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrank.llm.common import bind

SHINGLE_WORDS = 5
BINS = 128
#: Bins that an empty bin tries before it orders all that have a value.
TRIES = 8
_LOW = (1 << 57) - 1
#: The largest hash of each bin, in hash order; a bin that holds nothing smaller is empty.
_EMPTY = [((b - 64) << 57) | _LOW for b in range(BINS)]


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run."""
    return bind(F.split(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), " "), lambda words: F.slice(
        F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)])),
        F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 57)


def _filled(least: Column) -> Column:
    """Each bin's value, where empty bins borrow one; ``least`` holds every bin's smallest hash."""
    def fill(values: Column, present: Column) -> Column:
        def borrow(j: Column) -> Column:
            tried = [F.get(values, F.pmod(F.xxhash64(j, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
            ranked = F.transform(present, lambda x: F.struct(F.xxhash64(j, _bin(x)).alias("order"), x.alias("x")))
            return F.coalesce(*tried, F.array_min(ranked)["x"].bitwiseAND(_LOW))
        return F.transform(values, lambda value, j: F.coalesce(value, borrow(j)))

    low = F.transform(least, lambda x: F.nullif(x.bitwiseAND(_LOW), F.lit(_LOW)))
    there = F.filter(least, lambda x: x.bitwiseAND(_LOW) != _LOW)
    return bind(low, lambda values: bind(there, lambda present: fill(values, present)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as 16 longs of 8 bins each.

    Words end at spaces and line ends; letter case does not matter.  A null text counts as
    empty; all texts without words share one fingerprint.
    """
    hashes = _shingle_hashes(F.trim(F.coalesce(text, F.lit(""))))
    least = bind(F.sort_array(F.concat(hashes, _longs(_EMPTY))), lambda every: F.filter(
        every, lambda x, i: ~_bin(x).eqNullSafe(_bin(F.get(every, i - 1)))))
    return bind(bind(least, _filled), lambda bins: F.transform(_longs(list(range(1, BINS, 8))), lambda start: F.aggregate(
        F.slice(bins, start.cast("int"), 8), F.lit(0).cast("long"),
        lambda packed, x: F.shiftleft(packed, 8).bitwiseOR(x.bitwiseAND(255)))))


def as_text(print_: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits, two per bin."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' word runs, from their fingerprints: 0 to 1."""
    def differing(x: Column) -> Column:
        for k in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(x.bitwiseAND(0x0101010101010101))

    apart = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    by_chance = 1 / 256
    return F.greatest(F.lit(0.0), (1 - apart / BINS - by_chance) / (1 - by_chance))
