"""Document fingerprints by consistent weighted sampling.

A document is a set of words, each weighing as much as it has occurrences. A
sample is a word with a level between 1 and its weight, each as likely as any
other. Which one it is depends only on hashes of words and levels, so two
documents agree in a sample with the probability of their generalised Jaccard
similarity: the sum of the smaller weights over that of the greater ones.

Each sample has its own range of hashes and takes the least one in it. Where the
range is empty, it takes the least of all levels by a hash function of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def having(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def levels(hashes: Column) -> Column:
    """One hash for each level of each word, from the sorted hashes of all its occurrences."""
    def higher(first: Column, end: Column) -> Column:
        above = F.transform(F.sequence(first + 1, end - 1), lambda at: F.xxhash64(F.get(hashes, first), at - first))
        return F.when(end - first > 1, above).otherwise(F.array().cast("array<bigint>"))

    def of_words(firsts: Column) -> Column:
        return F.concat(F.transform(firsts, lambda first: F.get(hashes, first)),
                        F.flatten(F.transform(firsts, lambda first, no: higher(
                            first, F.coalesce(F.get(firsts, no + 1), F.size(hashes))))))

    places = F.sequence(F.lit(0), F.size(hashes) - 1)
    return having(F.filter(places, lambda at: ~F.get(hashes, at).eqNullSafe(F.get(hashes, at - 1))), of_words)


def least_hashes(hashes: Column, samples: int) -> Column:
    """The hash that each sample takes, from the sorted hashes of all levels."""
    def sample_of(h: Column) -> Column:
        return F.shiftright((F.shiftright(h, 32) + 2**31) * samples, 32)

    def of_all(no: Column) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, no)))

    def taken(firsts: Column) -> Column:
        numbers = F.lit(list(range(samples))).cast("array<bigint>")
        return having(F.map_from_arrays(F.transform(firsts, sample_of), firsts), lambda own: F.transform(
            numbers, lambda no: F.coalesce(F.try_element_at(own, no), of_all(no))))

    return having(F.filter(hashes, lambda h, at: ~sample_of(h).eqNullSafe(sample_of(F.get(hashes, at - 1)))), taken)


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """The fingerprint of a text, four hexadecimal digits for each sample."""
    words = F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), WHITE_SPACE), "")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))

    def marks(all_levels: Column) -> Column:
        return F.lower(F.array_join(F.transform(
            least_hashes(all_levels, samples), lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFF)), 4, "0")), ""))

    found = having(hashes, lambda h: F.when(F.size(h) > 0, having(F.sort_array(levels(h)), marks)))
    return F.coalesce(found, F.lit(""))


def fingerprints(docs: DataFrame, columns: Mapping[str, str], samples: int = SAMPLES) -> DataFrame:
    """``docs`` with a fingerprint for each text column; ``columns`` maps the text's name to the new one.

    Words are what white space parts; A to Z count as a to z. Equal texts have
    equal fingerprints; that of a text without words, or null, is empty. All
    rows, repeated ones too, and all columns stay; columns already named like the
    new ones are replaced. An empty table gives an empty result. Nothing is shuffled.
    """
    return docs.drop(*columns.values()).withColumns({name: fingerprint(F.col(text), samples) for text, name in columns.items()})


def likeness(one: Column, other: Column) -> Column:
    """Share of samples in which two fingerprints agree, 0 to 1; two empty ones are alike."""
    places = F.sequence(F.lit(1), F.length(one), F.lit(4))
    same = F.size(F.filter(places, lambda at: F.substr(one, at, F.lit(4)) == F.substr(other, at, F.lit(4))))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(4 * same / F.length(one))
