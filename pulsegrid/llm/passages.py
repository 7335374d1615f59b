"""Find passages that repeat across documents, wherever they stand in their lines.

Line breaks say little about where a copied passage begins, so paragraphs are cut by
content: each starts at the word whose five-word shingle hashes lowest in its
neighbourhood and is 24 words long. Any passage of 51 words or more therefore yields the
same paragraph in every text that holds it. Paragraphs get MinHash bands of a single hash,
the setting with the highest recall; those that collide are compared by the exact Jaccard
similarity of their shingles, first with one of them and then, where that leaves several
groups, all with each other. Connected components make the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components
from pulsegrid.llm.similar import divided_groups, similar_links
from pulsegrid.llm.staging import Staging
from pulsegrid.llm.words import Words, mix, row_bounds, shingles, text_words
from pulsegrid.sources.tables import read_table

SHINGLE = 5
PARAGRAPH_WORDS = 24
#: Of this many shingles in a row one starts a paragraph.
REACH = 28
#: Similar paragraphs miss all bands once in 600 at the threshold of 0.8.
BANDS = 4
PERCENT = 80
_BUCKETS = 1024

KEY = np.dtype([("key", "<u8"), ("name", "<u8"), ("times", "<i4")])


def paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, name and shingles (one row each) of every paragraph of a block of texts."""
    width = PARAGRAPH_WORDS - SHINGLE + 1
    value, at = shingles(words, SHINGLE)
    if len(value) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, width), np.uint64)
    row = words.row[at]
    reach = min(REACH, len(value))
    windows = np.lib.stride_tricks.sliding_window_view(value, reach)
    inside = np.flatnonzero(row[:len(windows)] == row[reach - 1:])
    start = np.unique(inside + windows[inside].argmin(1))
    start = start[start + width <= len(value)]
    start = start[row[start] == row[start + width - 1]]
    sets = value[start[:, None] + np.arange(width)]
    # A weighted sum over the shingles names the exact sequence of words.
    name = mix((sets * np.arange(1, 2 * width, 2, dtype=np.uint64)).sum(1, dtype=np.uint64))
    return at[start], name, sets


def _bands(name: np.ndarray, sets: np.ndarray) -> list[np.ndarray]:
    """One key for the exact paragraph and one per band."""
    return [name, *(mix(mix(sets + np.uint64(b)).min(1) + np.uint64(b)) for b in range(1, BANDS + 1))]


def _collisions(docs: DataFrame) -> DataFrame:
    """``key, hub, name``: the paragraphs of every key that occurs in several places.

    The hub is the key's smallest name.
    """
    def spread(batches):
        for batch in batches:
            held = [np.zeros(0, KEY)]
            for words in text_words(batch["text"]):
                at, name, sets = paragraphs(words)
                # Neighbours that overlap share their shingles, which counts as one place.
                beside = (np.diff(at) < PARAGRAPH_WORDS) & (np.diff(words.row[at]) == 0)
                for key in _bands(name, sets):
                    part = np.empty(len(name), KEY)
                    part["key"], part["name"], part["times"] = key, name, 1
                    part["times"][1:] = ~(beside & (key[1:] == key[:-1]))
                    held.append(part)
            found = _merged(np.concatenate(held))
            bucket = (found["key"] >> np.uint64(54)).astype(np.intp)
            bounds = row_bounds(bucket, _BUCKETS)
            used = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([found[bounds[k]:bounds[k + 1]].tobytes() for k in used], pa.binary())],
                names=["bucket", "keys"])

    def join(batches):
        held = [np.frombuffer(p, KEY) for batch in batches for p in batch["keys"].to_pylist()]
        if held:
            found = _merged(np.concatenate(held))
            _, first, group = np.unique(found["key"], return_index=True, return_inverse=True)
            several = (np.add.reduceat(found["times"].astype(np.int64), first) > 1)[group]
            columns = (found["key"], found["name"][first][group], found["name"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[several].view(np.int64)) for c in columns], names=["key", "hub", "name"])

    return (docs.select("text").mapInArrow(spread, "bucket int, keys binary").repartition("bucket")
            .mapInArrow(join, "key bigint, hub bigint, name bigint"))


def _merged(found: np.ndarray) -> np.ndarray:
    """One entry per key and name, sorted, with the occurrences added up."""
    found = found[np.lexsort((found["name"], found["key"]))]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found["key"][1:] != found["key"][:-1]) | (found["name"][1:] != found["name"][:-1])
    first = np.flatnonzero(fresh)
    out = found[first].copy()
    if len(out):
        out["times"] = np.minimum(np.add.reduceat(found["times"].astype(np.int64), first), 1 << 30)
    return out


def _located(docs: DataFrame) -> DataFrame:
    """``doc_id, start, name`` of every paragraph."""
    def locate(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in text_words(batch["text"]):
                at, name, sets = paragraphs(words)
                row = words.row[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + words.first]), pa.array(at - row_bounds(words.row, words.rows)[row]),
                     pa.array(name.view(np.int64))], names=["doc_id", "start", "name"])

    return docs.mapInArrow(locate, "doc_id bigint, start bigint, name bigint")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``name, items``: the shingles of one occurrence of each wanted paragraph (``name, doc_id, start``)."""
    by_doc = wanted.groupBy("doc_id").agg(F.collect_set("name").alias("names"))

    def gather(batches):
        for batch in batches:
            names = batch["names"].flatten().to_numpy().view(np.uint64)
            for words in text_words(batch["text"]):
                _, name, sets = paragraphs(words)
                name, first = np.unique(name, return_index=True)
                use = np.isin(name, names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[use].view(np.int64)), pa.array([np.unique(s).tobytes() for s in sets[first[use]]], pa.binary())],
                    names=["name", "items"])

    return (docs.join(by_doc, "doc_id").select("text", "names").mapInArrow(gather, "name bigint, items binary")
            .groupBy("name").agg(F.first("items").alias("items")))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["items"].to_pylist(), batch["hub_items"].to_pylist()):
                a, b = set(np.frombuffer(a, np.uint64).tolist()), set(np.frombuffer(b, np.uint64).tolist())
                keep.append(100 * len(a & b) >= PERCENT * len(a | b))
            yield batch.select(["hub", "name"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets, "name").join(sets.toDF("hub", "hub_items"), "hub")
            .select("hub", "name", "items", "hub_items").mapInArrow(compare, "hub bigint, name bigint"))


def _components(found: DataFrame, pairs: DataFrame, sets: DataFrame, staging: Staging) -> DataFrame:
    """``node, component`` of every paragraph that is similar to another one."""
    links = staging.put(_confirmed(pairs, sets))
    component = connected_components(links, "hub", "name")
    # Hubs have met all others of their key; the others have not met each other.
    others = found.where("hub != name").select("key", F.col("name").alias("node"))
    rest = staging.put(divided_groups(others, component))
    more = staging.put(similar_links(rest, sets.toDF("node", "items"), PERCENT))
    if more.isEmpty():
        return component
    return connected_components(links.union(more), "hub", "name")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every paragraph that repeats an earlier one or is repeated later.

    ``docs`` needs ``doc_id`` and ``text``; null ids and texts are left out and further
    columns ignored. Returns ``doc_id, start`` (words before the paragraph)``, n_words,
    first_doc_id, first_start`` (the earliest paragraph of its group) and ``kept`` (true for
    that one and what overlaps it). Texts without a repeated passage give no row.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null and text is not null")
    staging = Staging(docs.sparkSession, "passages")
    found = staging.put(_collisions(docs))
    names = found.select("name").distinct()
    places = staging.put(_located(docs).join(names, "name"))
    pairs = staging.put(found.where("hub != name").select("hub", "name").distinct())
    wanted = (pairs.select("name").unionByName(pairs.select(F.col("hub").alias("name"))).distinct()
              .join(places, "name").groupBy("name").agg(F.min("doc_id").alias("doc_id")))
    component = _components(found, pairs, staging.put(_shingle_sets(docs, wanted)), staging)
    grouped = staging.put(places.join(component, places["name"] == component["node"], "left").select(
        "doc_id", "start", F.coalesce("component", "name").alias("group")))
    place = F.struct("doc_id", "start")
    span = grouped.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    apart = (F.col("last.doc_id") > F.col("first.doc_id")) | (
        F.col("last.start") - F.col("first.start") >= PARAGRAPH_WORDS)
    return grouped.join(span.where(apart), "group").select(
        "doc_id", "start", F.lit(PARAGRAPH_WORDS).alias("n_words"), F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") - F.col("first.start") < PARAGRAPH_WORDS)).alias("kept"))


def corpus_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
