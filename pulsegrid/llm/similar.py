"""Compare all members of groups by their sets, without ever listing the pairs.

Members that are already connected need no comparison, and of the links found only those
are returned that connect something new, so the result never outgrows the members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of one group that are compared in one piece of work, at most about twice as many.
SLICE_MEMBERS = 512
#: Bits of the parity bitmaps by which most pairs are told apart.
PARITY_BITS = 512
#: Set items looked up in one step of the exact comparison.
ITEMS_AT_ONCE = 1 << 21


def divided_groups(members: DataFrame, component: DataFrame) -> DataFrame:
    """The groups whose members (``key, node``) are not all connected yet, with each member's ``component``."""
    known = (members.join(component.toDF("known", "component"), F.col("node") == F.col("known"), "left")
             .select(*members.columns, F.coalesce("component", "node").alias("component")))
    divided = known.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return known.join(divided.select("key"), "key")


def similar_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect all members of a group whose sets are similar.

    ``members`` holds ``key, node, component`` and ``sets`` the ``items`` of each ``node``,
    distinct 64-bit numbers in one binary value. Sets are similar when they share
    ``percent`` of their union. Large groups are dealt into slices, and every two slices
    meet in a task's tile of their own. Groups of the same members are compared once.
    """
    groups = (members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("content"))
              .groupBy("n", "content").agg(F.min("key").alias("key"))
              .select("key", F.ceil(F.col("n") / SLICE_MEMBERS).cast("int").alias("slices")))
    tiles = (members.join(groups, "key")
             .withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select("node", "component", "slice", (F.col("slice") == F.col("other")).alias("alone"),
                     F.xxhash64("key", F.least("slice", "other"), F.greatest("slice", "other")).alias("tile")))
    dealt = tiles.join(sets, "node").repartition("tile").sortWithinPartitions("tile")

    def compare(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tile = batch["tile"].to_numpy()
            cut = int(np.searchsorted(tile, tile[-1]))
            if cut or (held and held[-1]["tile"][-1].as_py() != tile[-1]):
                yield _connect(pa.Table.from_batches([*held, batch.slice(0, cut)]), percent)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _connect(pa.Table.from_batches(held), percent)

    return dealt.mapInArrow(compare, "a bigint, b bigint")


def _parities(owner: np.ndarray, items: np.ndarray, n: int) -> np.ndarray:
    """For each set, which of the ``PARITY_BITS`` classes of items it holds an odd number of."""
    width = PARITY_BITS // 64
    bits = np.zeros(n * width, np.uint64)
    cell = (items >> np.uint64(32)) % np.uint64(PARITY_BITS)
    np.bitwise_xor.at(bits, owner * width + (cell >> np.uint64(6)).astype(np.intp), np.uint64(1) << (cell & np.uint64(63)))
    return bits.reshape(n, width)


def _connect(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """New links between the similar members of each tile."""
    tile, node, part, alone = (rows[c].to_numpy() for c in ("tile", "node", "slice", "alone"))
    _, label = np.unique(rows["component"].to_numpy(), return_inverse=True)
    sets = [np.frombuffer(s, np.uint64) for s in rows["items"].to_pylist()]
    size = np.array([len(s) for s in sets], np.int64)
    start = np.cumsum(size) - size
    flat = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(size)), size)
    parity = _parities(owner, flat, len(size))
    distinct, number = np.unique(flat, return_inverse=True)
    known = np.sort(owner * len(distinct) + number)

    links = []
    order = np.lexsort((size, tile))
    at, distance = np.arange(len(size)), 1
    while len(at):
        at = at[at + distance < len(size)]
        a, b = order[at], order[at + distance]
        near = (tile[a] == tile[b]) & (100 * size[a] >= percent * size[b])
        at, a, b = at[near], a[near], b[near]
        # A tile of two slices leaves pairs within one slice to that slice's own tile.
        open_pair = (label[a] != label[b]) & ((part[a] != part[b]) | alone[a])
        a, b = a[open_pair], b[open_pair]
        total = size[a] + size[b]
        overlap = -(-percent * total // (100 + percent))
        close = np.bitwise_count(parity[a] ^ parity[b]).sum(1, dtype=np.int64) <= total - 2 * overlap
        a, b, overlap = a[close], b[close], overlap[close]
        cuts = np.flatnonzero(np.diff(np.cumsum(size[a]) // ITEMS_AT_ONCE)) + 1
        for a, b, overlap in zip(np.split(a, cuts), np.split(b, cuts), np.split(overlap, cuts)):
            pair = np.repeat(np.arange(len(a)), size[a])
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(size[a]) - size[a], size[a])
            wanted = b[pair] * len(distinct) + number[start[a][pair] + nth]
            shared = known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted
            similar = np.bincount(pair[shared], minlength=len(a)) >= overlap
            for x, y in zip(a[similar].tolist(), b[similar].tolist()):
                if label[x] != label[y]:
                    links.append((node[x], node[y]))
                    label[label == label[x]] = label[y]
        distance += 1
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])
