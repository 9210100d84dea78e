"""Document fingerprints by one-permutation MinHash, in built-in functions and without a shuffle.

Each word shingle is hashed once. The hash's high bits pick a bin, and each bin keeps its least hash (Li, Owen
and Zhang, 2012). An empty bin borrows from the first filled one in a random order of its own (Shrivastava,
"Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only the low bits of each bin are stored
(Li and König, 2010), and comparisons correct for the chance that such short values agree by accident.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    isnotnull,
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

from priceloom.llm.support.documents import texts
from priceloom.llm.support.expressions import let

# Nearly every empty bin finds a filled one within so many draws. The rest rank all filled bins at once.
_NUM_DRAWS = 8


@dataclass(frozen=True)
class SketchConfig:
    """The shape of a fingerprint: ``bins`` values of ``bits`` bits each, packed into longs."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill at least one long, bits at most 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """An array of longs that depends only on the text's set of shingles, ignoring case and spacing.

        A text shorter than a shingle is one shingle, so null, empty and blank texts all agree.
        """
        words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
        minima = let(
            self._sorted_with_marks(let(words, self._shingle_hashes)),
            self._first_of_each_bin,
        )
        return let(let(minima, self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """The Jaccard similarity that two fingerprints suggest, from 0 to 1."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        lowest_bits = int.from_bytes(lowest_bits.to_bytes(8), signed=True)

        def differing(one: Column, other: Column) -> Column:
            shifted = (
                shiftrightunsigned(one.bitwiseXOR(other), shift)
                for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lowest_bits)
            )

        agreement = (
            1
            - aggregate(zip_with(left, right, differing), lit(0), lambda a, b: a + b)
            / self.bins
        )
        chance = 2.0**-self.bits
        return greatest(lit(0.0), (agreement - chance) / (1 - chance))

    @property
    def _value_bits(self) -> int:
        """The bits of a non-negative hash that are left once the high ones have named its bin."""
        return 64 - self.bins.bit_length()

    @property
    def _mark(self) -> int:
        """The greatest value within a bin, which stands for an empty one."""
        return (1 << self._value_bits) - 1

    def _shingle_hashes(self, words: Column) -> Column:
        def shingle_hash(first: Column) -> Column:
            shingle = (
                get(words, first + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle, lit(0)), 1)

        return transform(
            sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0))),
            shingle_hash,
        )

    def _sorted_with_marks(self, hashes: Column) -> Column:
        marks = sequence(lit(self._mark), lit(2**63 - 1), lit(self._mark + 1))
        return sort_array(concat(hashes, marks))

    def _bin(self, value: Column) -> Column:
        return shiftright(value, self._value_bits)

    def _first_of_each_bin(self, ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: (at == 0)
            | (self._bin(value) != self._bin(get(ordered, at - 1))),
        )

    def _densified(self, minima: Column) -> Column:
        def borrow(bins: Column, filled: Column) -> Column:
            def value(own: Column, at: Column) -> Column:
                draws = (
                    xxhash64(at, lit(draw)).bitwiseAND(self.bins - 1).cast("int")
                    for draw in range(_NUM_DRAWS)
                )
                ranks = transform(filled, lambda other: xxhash64(at, self._bin(other)))
                best = let(
                    ranks,
                    lambda ranked: array_position(ranked, array_min(ranked)).cast(
                        "int"
                    ),
                )
                lent = coalesce(
                    *(bins[draw] for draw in draws), element_at(filled, best)
                )
                # Hashed again, two values whose low bits agree by chance do not agree in every bin they are lent to.
                return coalesce(own, xxhash64(lent, at))

            return transform(bins, value)

        sparse = transform(
            minima,
            lambda least: when(least.bitwiseAND(self._mark) != self._mark, least),
        )
        return let(
            sparse,
            lambda bins: let(
                F.filter(bins, isnotnull), lambda filled: borrow(bins, filled)
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_long = 64 // self.bits

        def one_long(first: Column) -> Column:
            return aggregate(
                sequence(first, first + (per_long - 1)),
                lit(0).cast("long"),
                lambda packed, at: shiftleft(packed, self.bits).bitwiseOR(
                    values[at].bitwiseAND(2**self.bits - 1)
                ),
            )

        return transform(sequence(lit(0), lit(self.bins - 1), lit(per_long)), one_long)


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    return lower(
        array_join(
            transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(
    documents: DataFrame, sketch: SketchConfig = SketchConfig()
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row, repeated ones too."""
    return texts(documents).select(
        "doc_id", sketch.fingerprint(col("text")).alias("fingerprint")
    )
