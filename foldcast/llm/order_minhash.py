"""Order MinHash: fingerprints that notice moved and repeated passages, in SQL functions only.

A text is its sequence of word k-mers. Each k-mer is numbered by how often it occurred before, and
that pair is hashed. One hash serves all positions of the signature: its top bits pick a bin, and
every bin selects its few lowest k-mers, puts them back in text order and hashes the tuple. Two
texts agree in a bin only if they share those k-mers *and* their order, which ties the likeness of
signatures to edit distance (Marçais et al., 2019).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import passthrough_columns, text_of

# A sort key of 32 bits and a place in the text share one long, so that arrays sort as primitives.
_POSITION_BITS = 31

# An entry of a signature holds its bin above a tuple hash of this many bits.
_TUPLE_BITS = 24
_MAX_BIN_BITS = 8


def _packed(key: Column, place: Column) -> Column:
    return F.shiftleft(key, _POSITION_BITS).bitwiseOR(place)


def _unpack_key(packed: Column, bits: int = 32) -> Column:
    return F.shiftright(packed, _POSITION_BITS + 32 - bits)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(2**_POSITION_BITS - 1)


def _hash(*parts: Column, bits: int = 32) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - bits)


def _hash_kmers(k: int) -> Column:
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - k, F.lit(0)))
    return F.transform(
        places, lambda at: _hash(*(F.get("words", at + step) for step in range(k)))
    )


def _hash_with_occurrence(packed: Column, index: Column) -> Column:
    """Hash a k-mer with the number of its equals before it in ``grouped``, found by bisection."""

    def equal(back: Column | int) -> Column:
        return _unpack_key(F.get("grouped", index - back)) == _unpack_key(packed)

    def widen(back: Column, power: Column) -> Column:
        further = back + F.call_function("shiftleft", F.lit(1), power)
        return F.when(equal(further), further).otherwise(back)

    powers = F.sequence(F.ceil(F.log2(index)).cast("int"), F.lit(0))
    occurrence = F.when(equal(1), F.aggregate(powers, F.lit(0), widen)).otherwise(0)
    return _packed(_hash(_unpack_key(packed), occurrence), _unpack_position(packed))


def _signature_entry(tuple_size: int) -> Callable[[Column, Column], Column]:
    """The signature's entry at the first k-mer of each bin in ``chosen``, and null at the rest."""

    def entry(packed: Column, index: Column) -> Column:
        def member(step: int) -> Column:
            other = F.get("chosen", index + step)
            return F.when(
                _unpack_key(other) == _unpack_key(packed),
                F.get("kmers", _unpack_position(other).cast("int")),
            )

        digest = _hash(*map(member, range(tuple_size)), bits=_TUPLE_BITS)
        return F.when(
            member(-1).isNull(), F.shiftleft(_unpack_key(packed), _TUPLE_BITS) + digest
        )

    return entry


def with_signature(
    docs: DataFrame,
    text_column: str = "text",
    name: str = "signature",
    k: int = 2,
    tuple_size: int = 2,
    bin_bits: int = 6,
) -> DataFrame:
    """Add the signature of every whole text: an ascending array with an entry per occupied bin.

    There are ``2 ** bin_bits`` bins. Words are split at white space and otherwise unchanged. A
    text of fewer than ``k`` words, even a null or empty one, is a single k-mer. The signature
    depends on the text alone, so repeated rows get equal ones. Nothing is shuffled.
    """
    if min(k, tuple_size) < 1 or not 0 <= bin_bits <= _MAX_BIN_BITS:
        raise ValueError(
            f"Need k and tuple_size from 1, and bin_bits up to {_MAX_BIN_BITS}"
        )

    def is_lowest(packed: Column, index: Column) -> Column:
        earlier = F.get("ranked", index - tuple_size)
        return ~_unpack_key(earlier, bin_bits).eqNullSafe(_unpack_key(packed, bin_bits))

    def by_bin_and_place(packed: Column) -> Column:
        return _packed(_unpack_key(packed, bin_bits), _unpack_position(packed))

    steps = {
        "kmers": _hash_kmers(k),
        "grouped": F.sort_array(F.transform("kmers", _packed)),
        "ranked": F.sort_array(F.transform("grouped", _hash_with_occurrence)),
        "chosen": F.sort_array(
            F.transform(F.filter("ranked", is_lowest), by_bin_and_place)
        ),
    }
    # Every step is used more than once, which keeps Catalyst from inlining it into a lambda.
    rows = docs.select(
        F.struct(*passthrough_columns(docs, [name])).alias("doc"),
        F.array_remove(F.split(text_of(text_column), r"\s"), "").alias("words"),
    )
    for step, value in steps.items():
        rows = rows.withColumn(step, value)
    signature = F.array_compact(F.transform("chosen", _signature_entry(tuple_size)))
    return rows.select("doc.*", signature.alias(name))


def signature_to_hex(signature: Column | str) -> Column:
    """A signature as text, eight hexadecimal digits per entry."""
    digits = F.transform(signature, lambda entry: F.lpad(F.hex(entry), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """The share of bins in which two signatures agree, among those that either occupies."""
    bins = F.transform(
        F.concat(left, right), lambda entry: F.shiftright(entry, _TUPLE_BITS)
    )
    return F.array_size(F.array_intersect(left, right)) / F.array_size(
        F.array_distinct(bins)
    )
