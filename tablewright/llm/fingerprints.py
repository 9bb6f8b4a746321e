"""Order MinHash fingerprints (Marçais et al., 2019), using only built-in Spark functions.

A text is split into k-mers, each tagged with its occurrence number. Under each of several hash
permutations, the smallest few k-mers are sorted by text position and hashed together. Two texts
match on such a hash only if they share those k-mers, with the same occurrence numbers and in the
same order, so similarity decreases with edit distance even when the k-mer sets are equal.

The permutations start at evenly spaced points on one hash ring. Each is uniformly random, and all
of them share a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import WHITESPACE_CHARS, let

# Longer runs without whitespace, such as Chinese text or encoded data, are tokenized by character.
MAX_WORD_LENGTH = 40
TOKEN_PATTERN = f"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}]{{1,{MAX_WORD_LENGTH}}}+(?![^{WHITESPACE_CHARS}])|[^{WHITESPACE_CHARS}]"

# A k-mer is packed into one positive integer: its hash, then this many low bits for its position.
_POSITION_BITS = 30
_HEX_DIGITS_PER_HASH = 8


def _pack_entry(hash_value: Column, position: Column) -> Column:
    high_bits = F.shiftrightunsigned(hash_value, _POSITION_BITS + 1)
    return F.shiftleft(high_bits, _POSITION_BITS).bitwiseOR(position)


def _unpack_hash(entry: Column) -> Column:
    return entry.bitwiseAND(-(2**_POSITION_BITS))


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(2**_POSITION_BITS - 1)


def _count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` by binary search. The array must not be empty."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    bits = F.sequence(
        F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.aggregate(bits, F.lit(0), search_step)


def _hash_kmers(tokens: Column, k: int) -> Column:
    """Hash the k-mer ending at each token with its occurrence number, and sort by hash."""

    def hash_kmer(token: Column, index: Column) -> Column:
        return _pack_entry(
            F.xxhash64(token, *[F.get(tokens, index - lag) for lag in range(1, k)]),
            index,
        )

    def rehash_duplicates(kmers: Column) -> Column:
        def rehash_entry(entry: Column, index: Column) -> Column:
            occurrence = index - _count_below(kmers, _unpack_hash(entry))
            rehashed = _pack_entry(
                F.xxhash64(_unpack_hash(entry), occurrence), _unpack_position(entry)
            )
            return F.when(
                F.get(kmers, index - 1) >= _unpack_hash(entry), rehashed
            ).otherwise(entry)

        return F.sort_array(F.transform(kmers, rehash_entry))

    return let(F.sort_array(F.transform(tokens, hash_kmer)), rehash_duplicates)


def order_minhash(
    text: Column,
    k: int = 5,
    tuple_size: int = 2,
    hashes: int = 64,
    token: str = TOKEN_PATTERN,
) -> Column:
    """Compute a text's fingerprint: eight hexadecimal digits for each of ``hashes`` ordered tuples.

    Tokens are the matches of the regex ``token``. The default matches words, or single characters
    in longer runs without whitespace; ``(?s).`` matches every character. The first k-mers of a text
    are shorter, so every token contributes. Texts of one or two tokens match only if their tokens
    are equal. A text with no tokens gets an all-zero fingerprint.
    """

    def build_signature(ring: Column) -> Column:
        def hash_tuple(start_index: Column) -> Column:
            min_entries = [
                ring[(start_index + rank) % F.size(ring)] for rank in range(tuple_size)
            ]
            unpacked = [
                F.struct(
                    _unpack_position(entry).alias("at"),
                    _unpack_hash(entry).alias("hash"),
                )
                for entry in min_entries
            ]
            tuple_hash = F.xxhash64(F.sort_array(F.array(*unpacked)).getField("hash"))
            return F.lpad(
                F.hex(F.shiftrightunsigned(tuple_hash, 64 - 4 * _HEX_DIGITS_PER_HASH)),
                _HEX_DIGITS_PER_HASH,
                "0",
            )

        origins = F.lit([2**63 * i // hashes for i in range(hashes)]).cast(
            "array<long>"
        )
        start_indices = F.transform(origins, lambda origin: _count_below(ring, origin))
        hex_digits = F.lower(F.array_join(F.transform(start_indices, hash_tuple), ""))
        return F.when(F.size(ring) > 0, hex_digits).otherwise(
            "0" * _HEX_DIGITS_PER_HASH * hashes
        )

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(token), 0)
    return let(
        let(tokens, lambda token_array: _hash_kmers(token_array, k)), build_signature
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching tuple hashes in two materialized fingerprints."""
    left, right = left.cast("binary"), right.cast("binary")
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_HEX_DIGITS_PER_HASH))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _HEX_DIGITS_PER_HASH)
        == F.substring(right, pos, _HEX_DIGITS_PER_HASH),
    )
    return F.size(matches) / F.size(starts)


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    output_col: str = "fingerprint",
    **minhash_options: object,
) -> DataFrame:
    """Add or replace ``output_col`` with the :func:`order_minhash` of the column ``text``.

    No shuffle is needed. Each fingerprint depends only on the row's full text, so null ids, ties,
    duplicate rows and empty tables need no special handling. Null, empty and whitespace-only texts
    all get the all-zero fingerprint.
    """
    return docs.withColumn(output_col, order_minhash(F.col(text), **minhash_options))
