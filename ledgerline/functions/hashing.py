"""The hash that places keyed messages in topic partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of 32-bit MurmurHash2, and the seed that the broker's own clients use.
_SEED, _FACTOR = 0x9747B28C, 0x5BD1E995
_LOW_32 = 0xFFFFFFFF


def _times(x: Column) -> Column:
    return (x * F.lit(_FACTOR)).bitwiseAND(F.lit(_LOW_32))


def _fold(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, bits))


def murmur2(key: Column) -> Column:
    """32-bit MurmurHash2 of a binary key, as an unsigned number in a BIGINT."""
    digits, length = F.hex(key), F.octet_length(key).cast("long")

    def byte(place: Column) -> Column:
        return F.conv(F.substring(digits, place * 2 + 1, F.lit(2)), 16, 10).cast("long")

    def word(start: Column) -> Column:
        parts = [F.shiftleft(byte(start + k), 8 * k) for k in range(4)]
        return parts[0] + parts[1] + parts[2] + parts[3]

    def add_word(state: Column, number: Column) -> Column:
        return _times(state).bitwiseXOR(_times(_fold(_times(word(number * 4)), 24)))

    words = F.floor(length / 4).cast("int")
    numbers = F.when(words > 0, F.sequence(F.lit(0), words - 1)).otherwise(F.array().cast("array<int>"))
    state = F.aggregate(numbers, F.lit(_SEED).cast("long").bitwiseXOR(length), add_word)
    # Up to three bytes that fill no word.
    rest = [F.when(length % 4 > k, F.shiftleft(byte(words * 4 + k), 8 * k)).otherwise(F.lit(0).cast("long")) for k in range(3)]
    mixed = state.bitwiseXOR(rest[0] + rest[1] + rest[2])
    state = F.when(length % 4 > 0, _times(mixed)).otherwise(state)
    return _fold(_times(_fold(state, 13)), 15)


def message_partition(key: Column, partitions: int) -> Column:
    """Topic partition of a message key, the same that a Kafka producer chooses for it."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
