"""Shards of near-equal bytes, through a stored map of virtual slots.

Rows are hashed into a fixed number of slots by their text, so equal texts share
a slot and a shard.  Only the slots' bytes decide which shard each slot goes to.
The map from slots to shards is a small versioned table; a later version moves as
few slots as it needs to even out the bytes of new data or to fill a new shard.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.numbering import numbered
from shelfprice.session import cut_lineage, output_path, path_exists

SLOTS = 4096
#: A text group above this share of a shard is dealt over all slots row by row.
_LARGEST_SHARE = 0.97
_MAP = "slot int, shard int"


def with_slots(rows: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``rows`` with ``size`` (UTF-8 bytes of the text and one) and ``slot_id``.

    Equal texts get one slot, null texts too.  Only a group of equal texts with more
    bytes than one shard should hold is spread over the slots by the rows' ids.
    """
    text = F.col(text_col)
    sized = rows.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).withColumn(
        "_group", F.xxhash64(text)
    )
    # Fewer groups than shards can be larger than a shard.
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = sized.groupBy("_group").agg(F.sum("size").alias("_bytes"))
    large = [r[0] for r in groups.where(F.col("_bytes") > _LARGEST_SHARE * total / shards).select("_group").collect()]
    key = F.when(F.col("_group").isin(large), F.xxhash64(id_col, "_group")) if large else F.lit(None)
    return sized.withColumn("slot_id", F.pmod(F.coalesce(key, "_group"), F.lit(SLOTS)).cast("int")).drop("_group")


def balanced_map(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of every slot, with near-equal bytes per shard.

    Without a current map the largest slots are dealt first, each to the emptiest
    shard.  With one, slots stay where they are unless a move from the fullest to
    the emptiest shard brings the two closer together.
    """
    sizes = {slot: slot_bytes.get(slot, 0) for slot in range(SLOTS)}
    if current is None:
        result, heap = {}, [(0, shard) for shard in range(shards)]
        for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
            held, shard = heapq.heappop(heap)
            result[slot] = shard
            heapq.heappush(heap, (held + sizes[slot], shard))
        return result
    result = {slot: shard if shard < shards else None for slot, shard in current.items()}
    held, slots = dict.fromkeys(range(shards), 0), defaultdict(list)
    for slot in sorted(result, key=lambda s: (-sizes[s], s)):
        if result[slot] is None:
            result[slot] = min(held, key=lambda k: (held[k], k))
        held[result[slot]] += sizes[slot]
        slots[result[slot]].append(slot)
    while True:
        full, empty = max(held, key=lambda k: (held[k], -k)), min(held, key=lambda k: (held[k], k))
        gap = held[full] - held[empty]
        fitting = [slot for slot in slots[full] if 0 < sizes[slot] < gap]
        if not fitting:
            return result
        slot = min(fitting, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        slots[full].remove(slot)
        slots[empty].append(slot)
        result[slot] = empty
        held[full] -= sizes[slot]
        held[empty] += sizes[slot]


def store_map(spark: SparkSession, path: str, shards_by_slot: dict[int, int]) -> int:
    """Adds a version of the slot map below ``path`` and returns its number, from 1.

    The number of a version that a stopped run left unfinished is not used again.
    """
    version = latest_version(spark, path) + 1
    while path_exists(spark, f"{path}/version={version}"):
        version += 1
    rows = spark.createDataFrame(sorted(shards_by_slot.items()), _MAP)
    rows.coalesce(1).write.parquet(f"{path}/version={version}")
    return version


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest map that was stored whole; 0 if there is none."""
    version = whole = 0
    while path_exists(spark, f"{path}/version={version + 1}"):
        version += 1
        if path_exists(spark, f"{path}/version={version}/_SUCCESS"):
            whole = version
    return whole


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(_MAP).parquet(f"{path}/version={version}")


def shard_by_bytes(
    rows: DataFrame, shards: int, map_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``rows`` with ``size``, ``slot_id``, ``shard`` and ``place``, without the text.

    The newest map below ``map_path`` is edited for the rows' bytes and stored as the
    next version.  ``place`` numbers the rows of a shard from 0.  An empty table gets
    a map and no rows; repeated rows each have a place.
    """
    spark = rows.sparkSession
    checksum = F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32")
    slotted = cut_lineage(
        with_slots(rows.select(id_col, text_col), shards, id_col, text_col).select(id_col, "size", checksum, "slot_id")
    )
    # One row per slot.
    slot_bytes = dict(slotted.groupBy("slot_id").agg(F.sum("size")).collect())
    version = latest_version(spark, map_path)
    current = dict(load_map(spark, map_path, version).collect()) if version else None
    version = store_map(spark, map_path, balanced_map(slot_bytes, shards, current))
    mapping = load_map(spark, map_path, version).withColumnRenamed("slot", "slot_id")
    placed = slotted.join(F.broadcast(mapping), "slot_id")
    counts = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n_rows"))
    return numbered(placed, "shard", [id_col, "slot_id", "size", "text_crc32"], counts, "place")


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """The shard of every document and its place there; shards hold near-equal bytes.

    With an output folder set, a rerun edits the slot map of the last run, so documents
    move only as far as new data make it necessary.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    no_growth: Column = F.lit(None).cast("int")
    return shard_by_bytes(docs, shards, output_path(spark, "slot-map")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), no_growth.alias("grown_shard"), "slot_id",
    )
