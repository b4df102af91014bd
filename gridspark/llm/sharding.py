"""Sharding through fixed virtual slots and a versioned slot-to-shard map.

Records hash into a fixed number of slots; only the slot-to-shard map decides where a slot lives.
Rebalancing edits that map: it moves the fewest, best fitting slots from heavy to light shards and
stores the result as a new version, so readers of an older version keep working.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.common import shared_path, table

SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """Shard of every slot, by slot number."""

    version: int
    shards: tuple[int, ...] = field(repr=False)

    @classmethod
    def initial(cls, shard_count: int, slots: int = SLOTS) -> SlotMap:
        return cls(0, tuple(s % shard_count for s in range(slots)))

    def rebalance(self, slot_bytes: dict[int, int], shard_count: int) -> SlotMap:
        """The next version, with the shards' bytes as near equal as moving whole slots allows.

        Each step moves, from the heaviest to the lightest shard, the largest slot of at most half
        their difference, or else the smallest one that still narrows it.
        """
        owner = [s if s < shard_count else i % shard_count for i, s in enumerate(self.shards)]
        held: list[list[tuple[int, int]]] = [[] for _ in range(shard_count)]
        for slot, size in slot_bytes.items():
            if size:
                held[owner[slot]].append((size, slot))
        for own in held:
            own.sort()
        load = [sum(size for size, _ in own) for own in held]
        while True:
            heavy, light = load.index(max(load)), load.index(min(load))
            gap = load[heavy] - load[light]
            at = max(0, bisect_right(held[heavy], (gap // 2, len(owner))) - 1)
            if gap == 0 or held[heavy][at][0] >= gap:
                return SlotMap(self.version + 1, tuple(owner))
            size, slot = held[heavy].pop(at)
            insort(held[light], (size, slot))
            owner[slot] = light
            load[heavy] -= size
            load[light] += size

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store this version beside the earlier ones."""
        rows = spark.createDataFrame(list(enumerate(self.shards)), "slot int, shard int")
        rows.coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int) -> SlotMap:
        rows = spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()
        return cls(version, tuple(r.shard for r in rows))


def record_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, stored size in bytes (text and one separator), text checksum and virtual slot of
    every record. A null text counts as empty; null ids share one slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def shard_records(docs: DataFrame, shard_count: int = 16, current: SlotMap | None = None,
                  folder: str | None = None) -> DataFrame:
    """Assign every record to a shard of near equal bytes, with its position in the shard.

    Takes doc_id and text; other columns are ignored. Equal rows are records of their own. Bytes
    are summed per slot (at most one row per slot reaches the driver), the current map is edited
    and stored in `folder` as a new version, and positions follow slot by slot, so no task orders a
    whole shard. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    current = current or SlotMap.initial(shard_count)
    records = record_slots(docs, len(current.shards))
    slots = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    edited = current.rebalance({r.virtual_slot: r.bytes for r in slots}, shard_count)
    edited.save(spark, folder or shared_path(spark))
    filled, starts = [0] * shard_count, []
    for r in sorted(slots, key=lambda r: r.virtual_slot):
        shard = edited.shards[r.virtual_slot]
        starts.append((r.virtual_slot, shard, filled[shard]))
        filled[shard] += r.n
    placed = F.broadcast(spark.createDataFrame(starts, "virtual_slot int, shard int, start long"))
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("nth", F.row_number().over(order))
        .join(placed, "virtual_slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot"),
                "virtual_slot", F.lit(edited.version).alias("map_version"))
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes; `slot` is the record's position in its shard."""
    return shard_records(table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
