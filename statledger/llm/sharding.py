"""Shards from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statledger.llm.tables import free_name

#: The ring is cut into this many slices; every slice is one row of the plan, so the
#: plan that is broadcast stays under a few MB however many rows there are.
RING_SLICES = 1 << 16


def _point(shard: int, node: int, slices: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little") % slices


def plan_ring(counts: dict[int, int], shards: int, virtual_nodes: int, slices: int,
              headroom: float = 0.0) -> Iterator[tuple[int, int, int, int, int]]:
    """Deal the rows of each slice to shards: (slice, first rank, end rank, shard, first slot).

    A slice belongs to the next virtual node clockwise.  Every shard first takes the
    rows of its own slices up to its capacity; what overflows walks on clockwise to the
    next shard with room.  Capacities are (1 + headroom) times the mean; without
    headroom they add up to the number of rows, so shards differ by one row at most.
    """
    total = sum(counts.values())
    if headroom:
        room = [int(total * (1 + headroom) / shards) + 1] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    ring = sorted((_point(s, v, slices), s) for s in range(shards) for v in range(virtual_nodes))
    taken = [0] * shards
    onward = list(range(len(ring)))  # a node of a full shard points on to a later one

    def with_room(node: int) -> int:
        path = []
        while True:
            if onward[node] != node:
                path.append(node)
                node = onward[node]
            elif taken[ring[node][1]] >= room[ring[node][1]]:
                onward[node] = (node + 1) % len(ring)
            else:
                break
        for passed in path:
            onward[passed] = node
        return node

    overflow, node = [], 0
    for part in sorted(counts):
        while node < len(ring) and ring[node][0] < part:
            node += 1
        shard = ring[node % len(ring)][1]
        fits = min(counts[part], room[shard] - taken[shard])
        if fits:
            yield part, 0, fits, shard, taken[shard]
            taken[shard] += fits
        if fits < counts[part]:
            overflow.append((part, fits, node % len(ring)))
    for part, rank, node in overflow:
        while rank < counts[part]:
            node = with_room(node)
            shard = ring[node][1]
            fits = min(counts[part] - rank, room[shard] - taken[shard])
            yield part, rank, rank + fits, shard, taken[shard]
            taken[shard] += fits
            rank += fits


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", virtual_nodes: int = 64,
                  headroom: float = 0.0, slices: int = RING_SLICES) -> DataFrame:
    """``docs`` with a ``shard`` (0 to shards - 1) and a gapless ``slot`` within it.

    The first pass reads the key alone and counts rows by ring slice; the second ranks
    the rows within their slice and looks the shard up.  Rows with a NULL key share one
    place on the ring, and rows with equal keys may be dealt to several shards once
    theirs is full.  Columns already named ``shard`` or ``slot`` are replaced; an empty
    table stays empty.
    """
    spark = docs.sparkSession
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("shard", "slot")))
    part, rank = free_name(docs, "ring_slice"), free_name(docs, "ring_rank")
    place = F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")
    counts = {r[0]: r[1] for r in docs.groupBy(place.alias(part)).count().collect()}
    plan = spark.createDataFrame(
        list(plan_ring(counts, shards, virtual_nodes, slices, headroom)),
        "plan_slice int, first_rank long, end_rank long, shard int, first_slot long")
    order = ", ".join(f"`{c}`" for c, kind in docs.dtypes
                      if kind in ("string", "bigint", "int", "double") and c not in (key, "text"))
    ranked = docs.withColumn(part, place).withColumn(rank, F.expr(
        f"row_number() OVER (PARTITION BY `{part}` ORDER BY xxhash64(`{key}`), `{key}`{', ' * bool(order)}{order}) - 1"))
    within = ((F.col(part) == F.col("plan_slice")) & (F.col(rank) >= F.col("first_rank"))
              & (F.col(rank) < F.col("end_rank")))
    return (ranked.join(F.broadcast(plan), within)
            .withColumn("slot", F.col("first_slot") + F.col(rank) - F.col("first_rank"))
            .select(*docs.columns, "shard", "slot"))
