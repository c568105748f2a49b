"""Compact similarity fingerprints using one-permutation MinHash, built from native column expressions.

Bins follow Li, Owen and Zhang, "One Permutation Hashing" (2012), empty bins are filled as in
Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017), and the stored
bits follow Li and König, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm import corpus
from tillcast.llm.execution import let

# Number of bins to probe during densification before falling back to ranking all non-empty bins.
DIRECT_PROBES = 8


def _build_array(
    length: Column | int, element_fn: Callable[[Column], Column]
) -> Column:
    """Build the array ``[element_fn(0), ..., element_fn(length - 1)]``. ``length`` must be positive."""
    return transform(sequence(lit(0), lit(length) - 1), lambda index: element_fn(index))


@dataclass(frozen=True)
class Fingerprinter:
    """Compute fingerprints of ``bins`` values of ``bits`` bits each, over shingles of ``shingle_words`` words.

    Text is lowercased and split on ASCII whitespace. Null or blank text, or text shorter than a shingle,
    counts as one shingle, so every text has a fingerprint and identical texts share the same one.
    With the defaults, a fingerprint takes 128 bytes and has a standard error of at most 0.034.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins & (self.bins - 1)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bits (up to 16) and bins must be powers of two that give 64 bits or more."
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be positive.")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of ``text``, packed into an array of longs."""
        words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
        shingles = let(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        minima = let(sort_array(shingles), self._bin_minima)
        return let(
            minima,
            lambda filled: let(
                self._by_bin(filled), lambda bins: self._packed(bins, filled)
            ),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints.

        Corrects for random collisions, which occur in one of every ``2 ** bits`` unrelated bins.
        """
        low_bit_mask = lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(xor_word: Column) -> Column:
            folded = reduce(
                lambda a, b: a.bitwiseOR(b),
                [shiftright(xor_word, shift) for shift in range(self.bits)],
            )
            return bit_count(folded.bitwiseAND(low_bit_mask))

        xor_words = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        mismatches = aggregate(
            xor_words, lit(0), lambda acc, word: acc + count_mismatches(word)
        )
        corrected = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return let(
            corrected, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
        )

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            window = [
                get(word_hashes, start + offset) for offset in range(self.shingle_words)
            ]
            return shiftrightunsigned(xxhash64(lit(self.seed), *window), 1)

        return _build_array(
            greatest(size(word_hashes) - self.shingle_words + 1, lit(1)), hash_shingle
        )

    def _bin(self, shingle: Column) -> Column:
        """Return the leading bits of a 63-bit hash as its bin index, so sorting by hash also sorts by bin."""
        return shiftright(shingle, 64 - self.bins.bit_length()).cast("int")

    def _bins_passed(
        self, sorted_hashes: Column, shingle: Column, index: Column
    ) -> Column:
        return self._bin(shingle) - coalesce(
            self._bin(get(sorted_hashes, index - 1)), lit(-1)
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda shingle, index: self._bins_passed(sorted_hashes, shingle, index) > 0,
        )

    def _by_bin(self, minima: Column) -> Column:
        """Place each minimum at its bin index, filling the gaps with nulls."""

        def pad_with_nulls(minimum: Column, index: Column) -> Column:
            padding = array_repeat(
                lit(None).cast("long"), self._bins_passed(minima, minimum, index) - 1
            )
            return concat(padding, array(minimum))

        return flatten(transform(minima, pad_with_nulls))

    def _borrowed(self, bins: Column, minima: Column, empty_bin: Column) -> Column:
        """Return the minimum of the first non-empty bin in the probe sequence of ``empty_bin``.

        Each bin has its own probe sequence, which is the same for all texts.
        """
        bin_mask = lit(self.bins - 1)
        probes = [
            xxhash64(empty_bin, lit(-1 - attempt)) for attempt in range(DIRECT_PROBES)
        ]

        def rank_bin(minimum: Column) -> Column:
            return xxhash64(empty_bin, self._bin(minimum)).bitwiseAND(
                lit(-self.bins)
            ) + self._bin(minimum)

        probes.append(array_min(transform(minima, rank_bin)))
        return coalesce(
            *[get(bins, probe.bitwiseAND(bin_mask).cast("int")) for probe in probes]
        )

    def _packed(self, bins: Column, minima: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bin(word: Column, index: Column) -> Column:
            # Rehash densified values with their new bin index so one random collision is not repeated across bins.
            value = coalesce(
                get(bins, index), xxhash64(self._borrowed(bins, minima, index), index)
            )
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(lit(2**self.bits - 1))
            )

        def pack_word(word_index: Column) -> Column:
            bin_indices = sequence(
                word_index * bins_per_word, (word_index + 1) * bins_per_word - 1
            )
            return aggregate(bin_indices, lit(0).cast("long"), append_bin)

        return _build_array(self.bins // bins_per_word, pack_word)


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def fingerprint_documents(
    docs_df: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each input row, without a shuffle."""
    return docs_df.select(
        corpus.doc_id(), fingerprinter.fingerprint(corpus.text()).alias("fingerprint")
    )
