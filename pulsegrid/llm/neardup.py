"""Near-duplicate documents by one-permutation MinHash, confirmed on their full shingle sets.

One hash per shingle fills all bins of a signature: its high bits choose the bin, the
smallest hash stays. Empty bins borrow from bins chosen by a fixed random order
("optimal densification"), so short documents get usable signatures too. Bands of the
signature name buckets. Inside a bucket only links to one member, the hub, are proposed at
a time, so a bucket of any size gives as many candidates as it has members. When hubs find
no more links, whatever is still apart in a bucket is compared with all the rest of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components
from pulsegrid.llm.similar import divided_groups, similar_links
from pulsegrid.llm.staging import Staging
from pulsegrid.llm.words import mix, row_bounds, shingles, text_words
from pulsegrid.sources.tables import read_table

BINS = 128
#: Two documents at the threshold of 0.8 miss all 32 bands of 4 bins once in 20 million.
BAND_ROWS = 4

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, size: int):
    """Yield each text's row and its sorted distinct shingle hashes (uint64).

    A text of fewer words than ``size`` has one shingle, all its words; a text without
    words has none.
    """
    for words in text_words(texts):
        values, at = shingles(words, size)
        bounds = row_bounds(words.row[at], words.rows)
        ends = row_bounds(words.row, words.rows)
        for row in range(words.rows):
            own = values[bounds[row]:bounds[row + 1]]
            if not len(own) and ends[row + 1] > ends[row]:
                own = np.uint64(ends[row + 1] - ends[row]) * np.ones(1, np.uint64)
                for h in words.hash[ends[row]:ends[row + 1]]:
                    own = mix(own + h)
            yield words.first + row, np.unique(own)


def signature(values: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a non-empty set, every bin filled."""
    bins = (values >> np.uint64(57)).astype(np.intp)
    low = np.full(BINS, _EMPTY)
    # The values are sorted, so the first of each bin is its smallest.
    used, first = np.unique(bins, return_index=True)
    low[used] = values[first]
    full = low != _EMPTY
    attempt = 0
    empty = np.flatnonzero(~full)
    while len(empty):
        attempt += 1
        donor = (mix(np.uint64(attempt * BINS) + empty.astype(np.uint64)) % np.uint64(BINS)).astype(np.intp)
        low[empty[full[donor]]] = low[donor[full[donor]]]
        empty = empty[~full[donor]]
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One bucket name per band."""
    rows = low.reshape(-1, BAND_ROWS)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for j in range(BAND_ROWS):
        key = mix(key + rows[:, j])
    return key


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, bands`` of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def sign(batches):
        for batch in batches:
            ids, n, whole, bands = batch["doc_id"].to_numpy(), [], [], []
            for _, values in shingle_sets(batch["text"], size):
                n.append(len(values))
                whole.append(int(mix(np.add.reduce(mix(values + np.uint64(1)), keepdims=True)).view(np.int64)[0]))
                bands.append(band_keys(signature(values)).view(np.int64) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(n, pa.int64()), pa.array(whole, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return docs.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_hash bigint, bands array<bigint>")


def _shared_buckets(reps: DataFrame) -> DataFrame:
    """``key, doc_id, meetings``: the buckets that hold several documents.

    ``meetings`` sums the sizes of a document's buckets. Whatever stands at the centre of a
    group of near copies meets the others most often.
    """
    rows = reps.select("doc_id", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    live = rows.join(shared, "key")
    return live.join(live.groupBy("doc_id").agg(F.sum("members").alias("meetings")), "doc_id").drop("members")


def _with_hub(buckets: DataFrame) -> DataFrame:
    """Add each bucket's most central member and its component; ties go to the smallest id."""
    hubs = buckets.groupBy("key").agg(
        F.max(F.struct("meetings", (-F.col("doc_id")).alias("neg"), "component")).alias("top"))
    return buckets.join(hubs, "key").select(
        "key", "doc_id", "meetings", "component",
        (-F.col("top.neg")).alias("hub"), F.col("top.component").alias("hub_component"))


def _components(buckets: DataFrame, sets: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """``node, component`` of every document with a confirmed link.

    Each round compares all members of a bucket with its hub only. Members that stay in
    another component than the rest of their bucket are compared with its next hub in the
    following round. When a round finds no link, the members of every bucket that still
    holds several components are all compared with each other.
    """
    links, component = None, None
    buckets = buckets.withColumn("component", F.col("doc_id"))
    while True:
        starred = staging.put(_with_hub(buckets))
        pairs = starred.where("component != hub_component").select("hub", "doc_id").distinct()
        found = staging.put(_confirmed(pairs, sets, percent))
        links = found if links is None else links.unionByName(found)
        finished = found.isEmpty()
        if component is None or not finished:
            component = connected_components(links, "hub", "doc_id")
        others = starred.where("hub != doc_id").select("key", F.col("doc_id").alias("node"), "meetings")
        rest = divided_groups(others, component)
        if finished:
            break
        buckets = rest.withColumnRenamed("node", "doc_id")
    more = staging.put(similar_links(staging.put(rest), sets.toDF("node", "items"), percent))
    return component if more.isEmpty() else connected_components(links.union(more), "hub", "doc_id")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets overlap by at least ``percent`` of their union."""
    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["items"].to_pylist(), batch["hub_items"].to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["hub", "doc_id"]).filter(pa.array(keep, pa.bool_()))

    hub_sets = sets.select(F.col("doc_id").alias("hub"), F.col("items").alias("hub_items"))
    return (pairs.join(sets, "doc_id").join(hub_sets, "hub").select("hub", "doc_id", "items", "hub_items")
            .mapInArrow(compare, "hub bigint, doc_id bigint"))


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, items``: the whole shingle sets of the documents in ``ids``."""
    def gather(batches):
        for batch in batches:
            sets = [values.tobytes() for _, values in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "items"])

    return docs.join(ids, "doc_id", "left_semi").mapInArrow(gather, "doc_id bigint, items binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Words are
    compared with A-Z lower-cased. Returns one row per ``doc_id`` (null ids are left out,
    repeated ids give repeated rows): ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (true for that document alone). A null text or one
    without words has no shingles and is linked with nothing.

    Documents with equal shingle sets are linked outright and compared with others once.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    staging = Staging(docs.sparkSession, "near-duplicates")
    signed = staging.put(_signatures(docs, size))
    sets = (signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles")
            .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")))
    sets = staging.put(sets)
    buckets = staging.put(_shared_buckets(sets.select(F.col("first_id").alias("doc_id"), "bands")))
    items = staging.put(_full_sets(docs, buckets.select("doc_id").distinct(), size))
    component = _components(buckets, items, percent, staging)
    grouped = (sets.join(component, sets["first_id"] == component["node"], "left")
               .select("set_hash", "n_shingles", F.coalesce("component", "first_id").alias("of_set")))
    out = (signed.select("doc_id", "n_shingles", "set_hash").join(grouped, ["set_hash", "n_shingles"], "left")
           .withColumn("component_id", F.coalesce("of_set", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    kept = near_duplicates(docs, size, percent).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates in the documents table, on four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4)
