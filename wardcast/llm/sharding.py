"""Partitions documents into size-balanced shards using a fixed set of virtual slots.

A document's slot is determined by a hash and is independent of the number of shards. A small, versioned map assigns
each slot to a shard, so rebalancing updates the map and moves only the reassigned slots.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from wardcast.functions.literals import array_literal
from wardcast.llm.columns import document_key, pack_row, unpack_row, text_or_empty
from wardcast.runtime import broadcast_if_small, checkpoint
from wardcast.sources import files

UNASSIGNED = -1
# A slot may be skewed by duplicate texts, so its rows are numbered and written in this many subpartitions.
N_SUBPARTITIONS = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts share a slot, and therefore a shard. The exceptions are texts whose duplicates together exceed
    the mean shard size, which are hashed by id instead. ``spread_texts`` holds their hashes and always has fewer
    entries than there are shards.
    """

    version: int
    n_shards: int
    shard_of: tuple[int, ...]
    spread_texts: tuple[int, ...] = ()

    def slot(self, key: Column) -> Column:
        """Return the virtual slot for a ``document_key``."""
        is_skewed = key["text_hash"].isin(list(self.spread_texts))
        return pmod(
            when(is_skewed, xxhash64(key)).otherwise(key["text_hash"]),
            len(self.shard_of),
        ).cast("int")

    def shard(self, slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return get(array_literal(self.shard_of, "int"), slot)

    def rebalanced(
        self, slot_bytes: np.ndarray, n_shards: int, tolerance: float
    ) -> SlotMap:
        """Return a map that balances shard sizes while moving few slots.

        A shard that exceeds the mean by more than ``tolerance`` releases its excess, preferring slots small enough
        to spread evenly. Released slots and those of removed shards are assigned, largest first, to the least
        loaded shard.
        """
        shard_of = np.array(
            [shard if shard < n_shards else UNASSIGNED for shard in self.shard_of]
        )
        is_assigned = shard_of != UNASSIGNED
        load = np.bincount(shard_of[is_assigned], slot_bytes[is_assigned], n_shards)
        mean = slot_bytes.sum() / n_shards
        is_overloaded = load > (1 + tolerance) * mean
        largest_first = np.argsort(-slot_bytes, kind="stable")
        for divisor, slot in product(
            (n_shards, 1), largest_first[is_assigned[largest_first]]
        ):
            shard = shard_of[slot]
            if (
                is_overloaded[shard]
                and 0 < slot_bytes[slot] <= (load[shard] - mean) / divisor
            ):
                load[shard] -= slot_bytes[slot]
                shard_of[slot] = UNASSIGNED
        for slot in largest_first[shard_of[largest_first] == UNASSIGNED]:
            shard_of[slot] = load.argmin() if slot_bytes[slot] else slot % n_shards
            load[shard_of[slot]] += slot_bytes[slot]
        return replace(self, n_shards=n_shards, shard_of=tuple(shard_of.tolist()))

    def moves_from(self, previous: SlotMap) -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each slot reassigned since ``previous``."""
        pairs = zip(previous.shard_of, self.shard_of, strict=True)
        return {slot: (old, new) for slot, (old, new) in enumerate(pairs) if old != new}


def record_size() -> Column:
    """Return a document's size in UTF-8 bytes, plus one for its separator. A null text has size 1."""
    return octet_length(text_or_empty()).cast("long") + 1


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version, by default the latest. Return None if the folder contains no slot maps."""
    names = [
        name
        for name in files.list_folder(spark, folder)
        if re.fullmatch(r"slots-\d+\.json", name)
    ]
    if not names:
        return None
    fields = json.loads(
        files.read_text(
            spark, f"{folder}/{names[-1] if version is None else _file_name(version)}"
        )
    )
    return SlotMap(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
    )


def balance_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Compute slot sizes, rebalance the latest map in ``folder``, and save it as a new version if it changed.

    ``n_slots`` applies only to the first version. If the number of shards is unchanged, shards within ``tolerance``
    of the mean keep their slots. If there are no documents, slots are assigned round-robin.
    """
    spark = docs.sparkSession
    latest = read_slot_map(spark, folder) or SlotMap(0, 0, (UNASSIGNED,) * n_slots)
    if not 0 < n_shards <= len(latest.shard_of):
        raise ValueError(f"n_shards must be from 1 to {len(latest.shard_of)}")
    sizes = checkpoint(
        docs.select(document_key().alias("key"), record_size().alias("size"))
    )
    total = sizes.agg(F.sum("size")).first()[0] or 0
    skewed = (
        sizes.groupBy("key.text_hash")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > total // n_shards)
    )
    updated = replace(
        latest, spread_texts=tuple(sorted(row.text_hash for row in skewed.collect()))
    )

    slot_bytes = np.zeros(len(updated.shard_of), np.int64)
    for slot, size in (
        sizes.groupBy(updated.slot(col("key"))).agg(F.sum("size")).collect()
    ):
        slot_bytes[slot] = size
    updated = updated.rebalanced(
        slot_bytes, n_shards, tolerance if n_shards == latest.n_shards else 0.0
    )
    if updated != latest:
        updated = replace(updated, version=latest.version + 1)
        files.create_text_atomic(
            spark,
            f"{folder}/{_file_name(updated.version)}",
            json.dumps(asdict(updated)),
        )
    return updated


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's ``virtual_slot``, ``shard`` and contiguous, zero-based ``position`` within the shard.

    Every row gets a unique position, even if its id or text is null, empty, very long or duplicated. Existing
    columns with those three names are replaced. To avoid sorting a whole shard, the position is computed as the
    subpartition's offset plus the row number within the subpartition.
    """
    key = col("key")
    rows = docs.select(document_key().alias("key"), pack_row())
    rows = rows.withColumns(
        {"virtual_slot": slot_map.slot(key), "lane": pmod(F.hash(key), N_SUBPARTITIONS)}
    )
    partition_cols = ["virtual_slot", "lane"]
    offsets = (
        rows.groupBy(*partition_cols)
        .count()
        .withColumn("shard", slot_map.shard(col("virtual_slot")))
        .withColumn(
            "offset",
            F.sum("count").over(Window.partitionBy("shard").orderBy(*partition_cols))
            - col("count"),
        )
    )
    numbered = rows.withColumn(
        "number",
        row_number().over(Window.partitionBy(*partition_cols).orderBy(key)) - 1,
    )
    joined = numbered.join(
        broadcast_if_small(offsets, N_SUBPARTITIONS * len(slot_map.shard_of)),
        partition_cols,
    )
    return unpack_row(
        joined,
        {
            "virtual_slot": col("virtual_slot"),
            "shard": col("shard"),
            "position": expr("offset + number"),
        },
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with a contiguous range of positions in each file."""
    partitioned = assign_shards(docs, slot_map).repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _file_name(version: int) -> str:
    return f"slots-{version:08d}.json"
