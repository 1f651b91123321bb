"""Order MinHash fingerprints: signatures that follow edit distance.

The words of a text form k-mers; each carries the number of its occurrence, so
repeats count.  For each part of the signature the k-mers with the smallest
hashes are selected, put back into text order and hashed as a tuple.  Two texts
agree in a part only if they share these k-mers in the same order.

Each part has its own share of the hash range, so a text is hashed once however
many parts the signature has.  Everything is a column expression: no shuffle and
no user-defined function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanscope.llm.common import let, words

PARTS = 32      # a power of two
TUPLE = 2       # k-mers selected for each part
KMER = 2        # words in a k-mer


def _kmers(w: Column) -> Column:
    """Hashes of all runs of ``KMER`` words; a shorter text is one k-mer of its own."""
    return F.when(F.size(w) == 0, F.array().cast("array<bigint>")) \
        .when(F.size(w) < KMER, F.array(F.xxhash64(w))) \
        .otherwise(F.transform(F.sequence(F.lit(0), F.size(w) - KMER), lambda i: F.xxhash64(
            *[F.get(w, i + k) for k in range(KMER)])))


class _Packed:
    """K-mers as plain integers, which sort fast: the upper bits are the hash, the lower ones the position."""

    MOST = 1 << 24      # k-mers of a text whose positions fit

    @staticmethod
    def pack(h: Column, position: Column) -> Column:
        return h.bitwiseAND(F.lit(-1 << 24)).bitwiseOR(position.cast("bigint"))

    @staticmethod
    def top(x: Column) -> Column:
        """An integer that starts with the bits of the hash."""
        return x

    @staticmethod
    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit((1 << 24) - 1))


class _Paired:
    """The same hashes and order for texts of any length, as pairs of hash and position."""

    @staticmethod
    def pack(h: Column, position: Column) -> Column:
        return F.struct(h.bitwiseAND(F.lit(-1 << 24)).alias("h"), position.cast("bigint").alias("i"))

    @staticmethod
    def top(x: Column) -> Column:
        return x["h"]

    @staticmethod
    def position(x: Column) -> Column:
        return x["i"]


def _numbered(hashes: Column, form: type) -> Column:
    """Packed k-mers, each hashed anew together with the number of its occurrence."""
    def hash_of(x: Column) -> Column:
        return F.shiftright(form.top(x), 24)

    def twin(s: Column, x: Column, j: Column) -> Column:
        return (j > 0) & (hash_of(F.get(s, j - 1)) == hash_of(x))

    def number(x: Column, k: Column) -> Column:
        return form.pack(F.xxhash64(hash_of(x), k.cast("int")), form.position(x))

    def later(s: Column) -> Column:
        # Second and further occurrences, in runs of equal hashes.
        starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: ~twin(s, F.get(s, j), j))
        return let(starts, lambda runs: F.flatten(F.transform(runs, lambda first, r: F.transform(
            F.slice(s, first + 1, F.coalesce(F.get(runs, r + 1), F.size(s)) - first),
            lambda x, k: number(x, k + 1)))))

    def by_run(s: Column) -> Column:
        firsts = F.transform(F.filter(s, lambda x, j: ~twin(s, x, j)), lambda x: number(x, F.lit(0)))
        return let(F.filter(s, lambda x, j: twin(s, x, j)), lambda again: F.when(
            F.size(again) == 0, firsts).otherwise(F.concat(firsts, later(again))))

    return let(F.sort_array(F.transform(hashes, lambda h, i: form.pack(h, i))), by_run)


def _select(kmers: Column, form: type) -> Column:
    """One hash for each part of the signature; null where a part has no k-mer."""
    def part(x: Column) -> Column:
        return F.shiftrightunsigned(form.top(x), 64 - PARTS.bit_length() + 1)

    def by_part(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: (j == 0) | (
            part(F.get(s, j - 1)) != part(F.get(s, j))))

        def chosen(first: Column) -> Column:
            least = F.filter(F.slice(s, first + 1, TUPLE), lambda x: part(x) == part(F.get(s, first)))
            in_order = F.sort_array(F.transform(least, lambda x: F.struct(
                form.position(x).alias("i"), F.shiftright(form.top(x), 24).alias("h"))))
            return F.struct(part(F.get(s, first)).cast("int").alias("part"),
                            F.xxhash64(F.transform(in_order, lambda x: x["h"])).alias("value"))

        return let(F.map_from_entries(F.transform(starts, chosen)), lambda found: F.transform(
            F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.element_at(found, p)))

    return let(F.sort_array(kmers), by_part)


def signature(text: Column) -> Column:
    """The fingerprint of a text: an array of ``PARTS`` hashes.

    Equal texts have equal fingerprints.  A part is null when no k-mer falls
    into its share of the hash range, which happens in short texts; a null,
    empty or blank text has only nulls.
    """
    nothing = F.transform(F.sequence(F.lit(1), F.lit(PARTS)), lambda _: F.lit(None).cast("bigint"))
    return let(let(words(text), _kmers), lambda h: F.when(F.size(h) == 0, nothing).when(
        F.size(h) <= _Packed.MOST, _select(_numbered(h, _Packed), _Packed)).otherwise(
        _select(_numbered(h, _Paired), _Paired)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts (0 to 1) among those that either signature fills; 1 if none does."""
    pairs = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).when(
        x.isNotNull() | y.isNotNull(), 0))
    return let(F.array_compact(pairs), lambda p: F.when(F.size(p) == 0, 1.0).otherwise(
        F.size(F.filter(p, lambda x: x == 1)) / F.size(p)))


def encoded(signature_: Column) -> Column:
    """A signature as text: hexadecimal parts joined by dots, empty parts left blank."""
    return F.array_join(F.transform(signature_, lambda x: F.coalesce(F.lower(F.hex(x)), F.lit(""))), ".")
