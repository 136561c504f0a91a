"""Stable placement of rows on shards through a permutation-filled lookup table.

Each shard has its own preference order over the slots of a prime-sized
table.  The shards take turns, each claiming its next preferred slot that is
still free, until the table is full.  Shards then own almost equal numbers of
slots, and adding or removing one moves few of the others' slots.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def claim_slots(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """The index into ``shards`` that owns each slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be one or more distinct names")
    if not _is_prime(table_size) or table_size < len(shards):
        raise ValueError("table_size must be a prime of at least the number of shards")
    place = [zlib.crc32(f"offset:{s}".encode()) % table_size for s in shards]
    step = [zlib.crc32(f"step:{s}".encode()) % (table_size - 1) + 1 for s in shards]
    owner, free = [-1] * table_size, table_size
    while True:
        for i in range(len(shards)):
            while owner[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % table_size
            owner[place[i]] = i
            free -= 1
            if not free:
                return owner


def slot_table(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """One row per slot: ``slot`` and the name of the ``shard`` that owns it."""
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, table_size)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select(F.col("slot").cast("long").alias("slot"),
                    F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def assign_shards(df: DataFrame, key: str | Column, shards: list[str],
                  table_size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, in one pass and without a shuffle.

    Equal keys, null included, share a shard.  The lookup table is broadcast;
    it has ``table_size`` rows however large ``df`` is.  Columns of ``df``
    named ``slot`` or ``shard`` are replaced.  An empty table stays empty.
    """
    key = df[key] if isinstance(key, str) else key
    placed = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(table_size))).drop("shard")
    return placed.join(F.broadcast(slot_table(df.sparkSession, shards, table_size)), "slot")
