"""I-Match fingerprints with randomised lexicons.

A fingerprint uses only terms whose inverse document frequency lies in a band:
very common terms say nothing, very rare ones are often slips or names.  The
distinct terms are sorted and hashed several times, each time those within another
fixed random subset of the lexicon, so that an edit changes some of the hashes
and leaves others.  Subsets come in several sizes: small ones tell how alike long
texts are, large ones do so for short texts.

Everything runs as SQL expressions on the documents' rows.  The lexicon is a
bitmap of fixed size, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaussfit.llm.licences import WORD, lower_ascii

#: Terms count if at least and at most this share of all documents has them.
BAND = (0.002, 0.05)
#: Subsets of each size, and hexadecimal digits of each one's hash.
SUBSETS, DIGITS = 16, 4
#: Sizes of the subsets: 1 / 2 to this power of the lexicon.
SIZES = (1, 3, 5, 7, 9, 11, 13)
#: Bits of the lexicon.  A term outside of the band that shares a bit with one inside counts as well, always.
LEXICON_BITS = 1 << 19

#: Terms are numbers of this many bits; a subset has those that begin like one of these random numbers.
_BITS = 62
_CORNERS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << _BITS, SUBSETS, np.int64).tolist()
#: Digits before the subsets' hashes, for all terms.
_WHOLE = 16


def terms(text: Column) -> Column:
    """The distinct words of a text as non-negative 64-bit numbers, sorted."""
    words = F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))
    numbers = F.transform(F.array_distinct(words), lambda w: F.xxhash64(w).bitwiseAND(F.lit((1 << _BITS) - 1)))
    return F.array_sort(numbers)


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> Column:
    """The terms within ``band`` over all of ``docs``, as a constant array of 64-bit words.

    Counts are combined before and after the shuffle; at most
    ``LEXICON_BITS / 64`` rows reach the Spark driver.
    """
    total = docs.count()
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    place = F.col("term") % LEXICON_BITS
    bits = counts.where((F.col("n") >= band[0] * total) & (F.col("n") <= max(band[1] * total, 1))).groupBy(
        F.floor(place / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).collect()
    known = [0] * (LEXICON_BITS // 64)
    for row in bits:
        known[row["word"]] = row["bits"]
    return F.lit(np.array(known, np.int64))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, known: Column) -> Column:
    """A hash of all terms of ``text`` and one for each subset of the lexicon, in one string.

    A subset without any of the terms has dashes.  Equal texts have the same
    fingerprint, a text without words an empty one.  A text that has words but none
    within the band is hashed with all of them.
    """
    def within(term: Column) -> Column:
        place = term % LEXICON_BITS
        return F.getbit(F.element_at(known, (F.floor(place / 64) + 1).cast("int")), (place % 64).cast("int")) == 1

    def hashed(part: Column, digits: int) -> Column:
        return F.when(F.size(part) > 0, F.substring(F.lpad(F.hex(F.xxhash64(part)), 16, "0"), 1, digits)).otherwise("-" * digits)

    def subsets(own: Column, corner: Column, sizes: tuple[int, ...]) -> Column:
        # a smaller subset around a corner lies within the larger ones
        inside = F.filter(own, lambda t: t.bitwiseXOR(corner) < F.lit(1 << (_BITS - sizes[0])))
        return _once(inside, lambda part: F.concat(hashed(part, DIGITS), subsets(part, corner, sizes[1:])) if sizes[1:] else hashed(part, DIGITS))

    def whole(own: Column) -> Column:
        hashes = F.transform(F.array(*map(F.lit, _CORNERS)), lambda corner: subsets(own, corner, SIZES))
        return F.when(F.size(own) > 0, F.concat(hashed(own, _WHOLE), F.array_join(hashes, ""))).otherwise(F.lit(""))

    def counted(every: Column) -> Column:
        return _once(F.filter(every, within), lambda band: F.when(F.size(band) > 0, band).otherwise(every))

    return _once(_once(terms(text), counted), whole)


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    The share of agreeing hashes, among subsets that hold a term of either text.
    Subsets of one size are looked at: the smallest of which at least half do so.
    """
    def compared(size: int) -> tuple[Column, Column]:
        def hashed(of: Column, subset: Column) -> Column:
            return of.substr(subset * DIGITS * len(SIZES) + _WHOLE + 1 + DIGITS * size, F.lit(DIGITS))

        pairs = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.struct(
            hashed(one, i).alias("one"), hashed(other, i).alias("other")))
        held = F.filter(pairs, lambda x: (x["one"] != "-" * DIGITS) | (x["other"] != "-" * DIGITS))
        return F.size(held), F.size(F.filter(held, lambda x: x["one"] == x["other"]))

    result = F.when(compared(0)[0] > 0, compared(0)[1] / compared(0)[0])
    for size in range(1, len(SIZES)):
        held, same = compared(size)
        result = F.when(held * 2 >= SUBSETS, same / held).otherwise(result)
    return F.when(one == other, 1.0).otherwise(F.coalesce(result, F.lit(0.0)))


def fingerprints(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``docs``; the lexicon comes from the same documents.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", fingerprint(text, lexicon(docs.select(text.alias("text")), band)).alias("fingerprint"))
