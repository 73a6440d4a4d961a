"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in DataFrame functions.

A key's shard depends only on the key and the shard count, so there is no hash ring to store. Growing from n to n + 1
shards moves 1 / (n + 1) of the keys, all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from landfall.functions.text import named
from landfall.llm.columns import columns_except
from landfall.operators.groups import with_running_total

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key takes about ln(n_shards) jumps. The probability that any 64-bit key exceeds this limit is below 1e-30.
_MAX_JUMPS = 128
_CHUNK_BITS = 16


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `n_shards` - 1."""
    if not 1 <= n_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        target = floor(
            (state["target"] + 1) * (lit(2.0**31) / (shiftright(high, 1) + 1))
        )
        return when(
            state["target"] < n_shards, _jump_state(high, low, state["target"], target)
        ).otherwise(state)

    zero = lit(0).cast("bigint")
    initial_state = _jump_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    steps = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(
        steps, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Map a key of any type to a shard. Keys are hashed as strings, so widening a column's type does not move rows."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, id_col: str = "doc_id", key_col: str | None = None
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Rows with the same `key_col` (the id by default) share a shard, and null is treated as a regular key. Slots are
    ordered by a hash of the id, which gives each shard a deterministic pseudorandom order and spreads the numbering of
    a hot key's rows across tasks. Rows with equal or null ids get adjacent slots. Existing `shard` and `slot` columns
    are replaced, and empty input produces empty output.
    """
    sort_key = xxhash64(lit("slot"), named(id_col).cast("string"))
    chunk_bits = max(4, _CHUNK_BITS - n_shards.bit_length())
    sharded = df.select(
        struct(*columns_except(df, ("shard", "slot"))).alias("row"),
        shard_for_key(named(key_col or id_col), n_shards).alias("shard"),
        shiftright(sort_key, 64 - chunk_bits).alias("chunk"),
        sort_key.alias("rank"),
    )
    return with_running_total(
        sharded, ["shard"], "chunk", ["rank"], lit(1), "slot"
    ).select("row.*", "shard", "slot")


def _jump_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
    return struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        target.alias("target"),
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Return the high and low 32 bits of (key * multiplier + 1) mod 2^64.

    Spark raises on integer overflow, so the multiplier is split into a high half and a signed low half to keep every
    partial product within a bigint.
    """
    multiplier_high = (_MULTIPLIER + 2**31) >> 32
    multiplier_low = _MULTIPLIER - (multiplier_high << 32)
    product = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(_LOW_32_MASK) + (
        low * multiplier_high
    ).bitwiseAND(_LOW_32_MASK)
    return (shiftright(product, 32) + cross_terms).bitwiseAND(
        _LOW_32_MASK
    ), product.bitwiseAND(_LOW_32_MASK)
