"""Order MinHash signatures (Marçais, DeBlasio, Pandey and Kingsford, 2019), as plain column expressions.

Each k-mer of a text is numbered by its occurrence, so that repeats count. A slot of the signature picks the few
that come first under its permutation, puts them back in text order and hashes that tuple. Two texts agree in a slot
only if they share those k-mers in the same order, so the likeness falls with their edit distance: moved passages
lower it, although they leave the set of k-mers almost as it is.

All permutations are rotations of one ring of hashes. So a text is hashed and sorted once, whatever the slot count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from terracelake.functions import ColumnOrName, as_column
from terracelake.llm.arrays import count_below, let

# Patterns of the units that k-mers are made of. Scripts that are written without spaces need characters.
WORDS, CHARACTERS = r"\S+", r"(?s)."

# A hash and a position are packed into one long, which sorts much faster than a struct.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def order_minhash(
    text: ColumnOrName, k: int = 2, picks: int = 2, slots: int = 64, unit: str = WORDS
) -> Column:
    """The signature of a whole text: ``slots`` integers, each the hash of ``picks`` k-mers of ``k`` units.

    It depends on nothing but the text, so equal texts and repeated rows have equal signatures. A text of fewer than
    ``k`` units is one k-mer. Null counts as empty, and all texts without units have the same signature.
    """
    if min(k, picks, slots) < 1:
        raise ValueError("k, picks and slots must be positive")
    units = regexp_extract_all(coalesce(as_column(text), lit("")), lit(unit), 0)
    kmers = let(units, lambda bound: sort_array(_hash_kmers(bound, k)))
    ring = let(kmers, lambda bound: sort_array(_rehash_by_occurrence(bound)))
    origins = array(
        *(
            lit((slot << 64) // slots - (1 << 63)).cast("bigint")
            for slot in range(slots)
        )
    )
    return let(
        ring,
        lambda bound: transform(
            origins, lambda origin: _tuple_hash(bound, origin, picks)
        ),
    )


def signature_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The share of slots in which two signatures agree."""
    return size(
        array_remove(zip_with(first, second, lambda a, b: a == b), False)
    ) / size(first)


def signature_to_hex(signature: ColumnOrName) -> Column:
    """A signature as text, eight hexadecimal digits per slot."""
    digits = transform(
        signature, lambda slot: lpad(F.hex(slot.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _hash_kmers(units: Column, k: int) -> Column:
    starts = sequence(lit(0), greatest(size(units) - k, lit(0)))
    return transform(
        starts,
        lambda at: _pack_entry(
            xxhash64(*(get(units, at + step) for step in range(k))), at
        ),
    )


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each of the sorted k-mers together with the number of its earlier occurrences."""

    def rehash(kmer: Column, index: Column) -> Column:
        first_possible = kmer.bitwiseAND(~_POSITION_MASK)
        is_repeat = get(kmers, index - 1) >= first_possible
        occurrence = when(
            is_repeat, index - count_below(kmers, first_possible)
        ).otherwise(0)
        return _pack_entry(
            xxhash64(first_possible, occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )

    return transform(kmers, rehash)


def _tuple_hash(ring: Column, origin: Column, picks: int) -> Column:
    def picked(first: Column) -> Column:
        entries = [get(ring, (first + step) % size(ring)) for step in range(picks)]
        return F.hash(origin, sort_array(array(*map(_unpack_entry, entries)))["kmer"])

    return let(count_below(ring, origin.bitwiseAND(~_POSITION_MASK)), picked)


def _pack_entry(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_entry(entry: Column) -> Column:
    return struct(
        entry.bitwiseAND(_POSITION_MASK).alias("position"),
        entry.bitwiseAND(~_POSITION_MASK).alias("kmer"),
    )
