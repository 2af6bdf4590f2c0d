"""Split a corpus into size-balanced shards using a fixed number of virtual slots.

Each record is hashed to one of thousands of slots, and a small versioned map assigns slots to
shards. Rebalancing updates the map by reassigning only as many whole slots as needed, so a record's
slot never changes.
"""

import json
import math
import uuid
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from weatherlake.llm.texts import text_or_empty
from weatherlake.operators.skew import BROADCAST_ROWS
from weatherlake.session import materialize_table, get_shuffle_partitions
from weatherlake.sources.folders import Folder

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD = 8

ADDED_COLUMNS = ("size", "virtual_slot", "position", "shard")

UNASSIGNED_SHARD = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment.

    ``spread_texts`` holds the hashes of skewed texts, whose rows are assigned to slots by id.
    ``files`` is the name of this version's data folder, a sibling of the ``maps`` folder.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]
    files: str


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    *,
    slots: int = 4096,
    tolerance: float = 0.01,
    file_bytes: int = 128 << 20,
) -> SlotMap:
    """Write ``docs`` as the next version of the sharded corpus in ``folder`` and return its slot map.

    The first version fixes the number of ``slots``. Later versions may change the documents or
    ``num_shards``. They start from the latest map and reassign slots until shard sizes differ by at
    most ``tolerance`` times their mean, or no move improves the balance. Earlier versions stay readable.

    Identical texts share a slot and therefore a shard, with null treated as empty. The exception is a
    skewed text, whose copies exceed the mean shard size in the first version: it is distributed by id.
    Rows with null or duplicate ids are all written, and empty input produces an empty version. See
    ``read_shards`` for the added columns, which replace any input columns of the same name.
    """
    spark = docs.sparkSession
    records = docs.drop(*ADDED_COLUMNS).select(
        xxhash64(text_or_empty()).alias("text_hash"),
        xxhash64("doc_id").alias("id_hash"),
        (octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        struct("*").alias("document"),
    )
    previous_map = load_slot_map(spark, folder)
    if (
        not 1
        <= num_shards
        <= (len(previous_map.shard_of_slot) if previous_map else slots)
    ):
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    sizes = materialize_table(records.drop("document"))
    previous_map = previous_map or SlotMap(
        0,
        0,
        [UNASSIGNED_SHARD] * slots,
        _find_skewed_text_hashes(sizes, num_shards),
        "",
    )

    slot_bytes = np.zeros(len(previous_map.shard_of_slot), dtype=np.int64)
    for slot, total_bytes in (
        sizes.groupBy(_virtual_slot(previous_map)).sum("size").collect()
    ):
        slot_bytes[slot] = total_bytes
    shard_of_slot = rebalance_slots(
        previous_map.shard_of_slot, slot_bytes, num_shards, tolerance
    )
    version = previous_map.version + 1
    data_dir = f"shards-{version:06d}-{uuid.uuid4().hex}"
    slot_map = replace(
        previous_map,
        version=version,
        shards=num_shards,
        shard_of_slot=shard_of_slot,
        files=data_dir,
    )

    files_per_shard = math.ceil(
        max(slot_bytes.sum() / file_bytes, get_shuffle_partitions(spark)) / num_shards
    )
    partitioned = _partition_into_files(records, sizes, slot_map, files_per_shard)
    # An empty partitioned write produces no data files, so the schema would be lost.
    writer = (
        partitioned.write.partitionBy("shard")
        if slot_bytes.any()
        else partitioned.write
    )
    writer.option("compression", "zstd").parquet(f"{folder}/{data_dir}")

    # Commit by publishing the map last, atomically, so readers never see a partial version.
    Folder(spark, f"{folder}/{data_dir}").write_text(
        "_map.json", json.dumps(asdict(slot_map))
    )
    map_folder = _slot_map_folder(spark, folder)
    map_folder.create()
    map_folder.move_in(f"{folder}/{data_dir}/_map.json", _slot_map_filename(version))
    return slot_map


def read_shards(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Read one version of the sharded corpus, by default the latest.

    Each document includes its ``size`` in bytes, ``virtual_slot``, ``shard``, and ``position``
    within the shard. Positions are zero-based and contiguous.
    """
    slot_map = load_slot_map(spark, folder, version)
    if slot_map is None:
        raise FileNotFoundError(f"{folder} holds no such version of a sharded corpus")
    return spark.read.parquet(f"{folder}/{slot_map.files}")


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load the slot map for ``version`` (by default the latest), or return ``None`` if it does not exist."""
    map_folder = _slot_map_folder(spark, folder)
    filename = (
        max(map_folder.names(), default=None)
        if version is None
        else _slot_map_filename(version)
    )
    return (
        SlotMap(**json.loads(map_folder.read_text(filename)))
        if filename and map_folder.holds(filename)
        else None
    )


def rebalance_slots(
    shard_of_slot: list[int], slot_bytes: np.ndarray, num_shards: int, tolerance: float
) -> list[int]:
    """Assign slots that have no valid shard, then greedily move slots from larger shards to smaller ones."""
    assignment = np.array(shard_of_slot)
    assignment[assignment >= num_shards] = UNASSIGNED_SHARD
    shard_bytes = np.bincount(assignment + 1, slot_bytes, num_shards + 1)[1:]
    unassigned_slots = np.flatnonzero(assignment == UNASSIGNED_SHARD)
    for slot in unassigned_slots[
        np.argsort(-slot_bytes[unassigned_slots], kind="stable")
    ]:
        # Distribute empty slots evenly, since later versions may add records to them.
        assignment[slot] = (
            shard_bytes.argmin() if slot_bytes[slot] else slot % num_shards
        )
        shard_bytes[assignment[slot]] += slot_bytes[slot]

    while np.ptp(shard_bytes) > tolerance * shard_bytes.mean():
        target_shard = shard_bytes.argmin()
        # A move reduces the sum of squared shard sizes if the slot is smaller than the gap between the two shards.
        improves_balance = (slot_bytes > 0) & (
            slot_bytes < shard_bytes[assignment] - shard_bytes[target_shard]
        )
        if not improves_balance.any():
            break
        source_shard = assignment[
            np.where(improves_balance, shard_bytes[assignment], -1).argmax()
        ]
        gain = slot_bytes * (
            shard_bytes[source_shard] - shard_bytes[target_shard] - slot_bytes
        )
        slot = np.where(assignment == source_shard, gain, 0).argmax()
        assignment[slot] = target_shard
        shard_bytes[source_shard] -= slot_bytes[slot]
        shard_bytes[target_shard] += slot_bytes[slot]
    return assignment.tolist()


def _slot_map_folder(spark: SparkSession, folder: str) -> Folder:
    return Folder(spark, f"{folder}/maps")


def _slot_map_filename(version: int) -> str:
    return f"{version:06d}.json"


def _find_skewed_text_hashes(sizes: DataFrame, num_shards: int) -> list[int]:
    """Return hashes of texts whose copies exceed the mean shard size. There are fewer than ``num_shards``."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    text_sizes = sizes.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    return sorted(
        row.text_hash
        for row in text_sizes.filter(col("bytes") > total_bytes / num_shards).collect()
    )


def _virtual_slot(slot_map: SlotMap) -> Column:
    key = when(col("text_hash").isin(slot_map.spread_texts), col("id_hash")).otherwise(
        col("text_hash")
    )
    return pmod(key, len(slot_map.shard_of_slot)).cast("int")


def _partition_into_files(
    records: DataFrame, sizes: DataFrame, slot_map: SlotMap, files_per_shard: int
) -> DataFrame:
    """Repartition records by shard and file in one shuffle, using counts from ``sizes`` for each file's row offset."""
    shard_of_slot = from_json(lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    layout_cols = {
        "virtual_slot": _virtual_slot(slot_map),
        "shard": shard_of_slot[_virtual_slot(slot_map)],
        "file": pmod(xxhash64("id_hash", "text_hash"), files_per_shard),
    }
    num_files = slot_map.shards * files_per_shard
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("file")) - col(
        "count"
    )
    offsets = (
        sizes.withColumns(layout_cols)
        .groupBy("shard", "file")
        .count()
        .select("shard", "file", offset.alias("first"))
    )
    partitioned = records.withColumns(layout_cols).repartition(
        num_files, "shard", "file"
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "file").orderBy(
            "virtual_slot", "id_hash", "text_hash"
        )
    )
    numbered = partitioned.withColumn("place", row_number - 1)
    with_offsets = numbered.join(
        broadcast(offsets) if num_files <= BROADCAST_ROWS else offsets,
        ["shard", "file"],
    )
    return with_offsets.withColumn("position", col("first") + col("place")).select(
        "document.*", *ADDED_COLUMNS
    )
