"""Find benchmark passages in training texts by spaced seeds.

Texts are compared word by word, A-Z lower-cased. A seed is the hash of some of the words
under a fixed mask, so a passage in which single words were replaced still shares seeds
with its benchmark item wherever the mask ignores the replaced word. The masks are chosen
so that no stretch that counts is without a shared seed. Each shared seed fixes how item
and text lie against each other; the words are then compared all along that diagonal, and
the longest stretch in which enough words agree counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.words import mix, row_bounds, text_words
from pulsegrid.sources.tables import read_table

#: Which words of a run count for a seed ("1"). However the differing words lie, a stretch
#: of five words or more of which 80 % agree fits one of these masks somewhere.
MASKS = ("1111", "10111", "11011", "11101")
#: A stretch is a leak from so many words on, or when it covers a whole shorter item.
MIN_WORDS = 13
#: Share of words that agree within a stretch, in percent.
PERCENT = 80
#: Shorter items are everyday phrases and are not searched.
SHORTEST_ITEM = 6
#: Benchmark text sent to the executors at once; a larger benchmark takes more passes.
BLOCK_CHARS = 16_000_000
#: Words compared in one step.
WORDS_AT_ONCE = 1 << 21

HITS = "doc_id bigint, item_id bigint, start bigint, n_words bigint, n_equal bigint"


class SeedIndex:
    """The seeds and words of one block of benchmark items."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        blocks = list(text_words(pa.array(texts, pa.large_string())))
        self.ids = np.asarray(item_ids, np.int64)
        self.words = np.concatenate([w.hash for w in blocks])
        self.item = np.concatenate([w.row + w.first for w in blocks])
        self.bounds = row_bounds(self.item, len(texts))
        seeds, places = [], []
        for number, mask in enumerate(MASKS):
            seed, at = _seeds(self.words, self.item, mask, number)
            seeds.append(seed)
            places.append(at)
        seed, at = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(seed, kind="stable")
        self.seed, self.at = seed[order], at[order]
        # One byte per possible low end of a seed settles almost every lookup.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.seed & np.uint64(len(self.seen) - 1)] = True

    def lookup(self, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index into ``seed`` and place in the benchmark of every equal pair of seeds."""
        near = np.flatnonzero(self.seen[seed & np.uint64(len(self.seen) - 1)])
        left = np.searchsorted(self.seed, seed[near], "left")
        n = np.searchsorted(self.seed, seed[near], "right") - left
        which = np.repeat(near, n)
        within = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        return which, self.at[np.repeat(left, n) + within]


def _seeds(words: np.ndarray, row: np.ndarray, mask: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, number + 1, np.uint64)
    for j, used in enumerate(mask):
        if used == "1":
            total *= np.uint64(0xD6E8FEB86659FD93)
            total += words[j:n + j]
    at = np.flatnonzero(row[:n] == row[len(mask) - 1:])
    return mix(total[at]), at


def _longest_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The longest stretch from one agreeing word to another in which ``PERCENT`` of the words agree."""
    at = np.flatnonzero(equal)
    if not len(at):
        return 0, 0
    total = np.concatenate(([0], np.cumsum(np.where(equal, 100 - PERCENT, -PERCENT))))
    # The first begin whose sum is no higher than the end's is the farthest one.
    lowest = np.minimum.accumulate(total[at])
    begin = at[np.searchsorted(-lowest, -total[at + 1])]
    k = int(np.argmax(at + 1 - begin))
    return int(begin[k]), int(at[k]) + 1


def _agreeing(text: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """How many words agree on each diagonal."""
    size = high - low
    out = np.zeros(len(low), np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // WORDS_AT_ONCE)) + 1
    for part in np.split(np.arange(len(low)), cuts):
        n = size[part]
        which = np.repeat(np.arange(len(part)), n)
        place = np.arange(len(which)) - np.repeat(np.cumsum(n) - n - low[part], n)
        out[part] = np.bincount(which[text[place] == item[place - shift[part][which]]], minlength=len(part))
    return out


def find_leaks(doc_ids: np.ndarray, texts: pa.Array, index: SeedIndex) -> Iterator[tuple]:
    """Rows of ``HITS``: the longest leak of every item in every text."""
    for words in text_words(texts):
        which, at = [], []
        for number, mask in enumerate(MASKS):
            seed, begin = _seeds(words.hash, words.row, mask, number)
            found, place = index.lookup(seed)
            which.append(begin[found])
            at.append(place)
        which, at = np.concatenate(which), np.concatenate(at)
        if not len(which):
            continue
        bounds = row_bounds(words.row, words.rows)
        row, item, shift = words.row[which], index.item[at], which - at
        low = np.maximum(bounds[row], index.bounds[item] + shift)
        # Where a diagonal begins in text and benchmark tells it from all others.
        _, first = np.unique(low * len(index.words) + low - shift, return_index=True)
        row, item, shift, low = row[first], item[first], shift[first], low[first]
        high = np.minimum(bounds[row + 1], index.bounds[item + 1] + shift)
        n_item = index.bounds[item + 1] - index.bounds[item]
        needed = np.minimum(100 * MIN_WORDS, PERCENT * n_item)
        # The shortest stretch that counts already has so many agreeing words.
        likely = 10_000 * _agreeing(words.hash, index.words, low, high, shift) >= PERCENT * needed
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, shift, low, high, needed in np.stack([row, item, shift, low, high, needed])[:, likely].T.tolist():
            equal = words.hash[low:high] == index.words[low - shift:high - shift]
            begin, end = _longest_stretch(equal)
            if 100 * (end - begin) >= needed:
                leak = (end - begin, int(bounds[row] - low - begin), int(equal[begin:end].sum()))
                best[row, item] = max(leak, best.get((row, item), leak))
        for (row, item), (n, back, n_equal) in best.items():
            yield int(doc_ids[words.first + row]), int(index.ids[item]), -back, n, n_equal


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents, with the place and size of the longest stretch.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    further columns are ignored. Null or empty texts, null ids and items of fewer than
    six words match nothing; repeated items or documents each give their own row.
    The benchmark is read in blocks of bounded size, each searched in one pass over the
    documents, which are not shuffled. Returns one row per document and item:
    ``doc_id, item_id, start`` (words before the stretch)``, n_words, n_equal``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null and text is not null")
    items = (benchmark.select(F.col("item_id").cast("bigint"), "text")
             .where("item_id is not null and text is not null"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = int(chars // BLOCK_CHARS) + 1
    found = []
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        block = [r for r in block if len(r.text.encode().split()) >= SHORTEST_ITEM]
        if block:
            found.append(_search_pass(docs, SeedIndex([r.item_id for r in block], [r.text for r in block])))
    if not found:
        return docs.sparkSession.createDataFrame([], HITS)
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    return hits


def _search_pass(docs: DataFrame, index: SeedIndex) -> DataFrame:
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "item_id", "start", "n_words", "n_equal")])

    def search(batches):
        for batch in batches:
            rows = find_leaks(batch["doc_id"].to_numpy(), batch["text"], index)
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return docs.mapInArrow(search, HITS)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["leaking_id"], "left_anti")


def corpus_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the documents table."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
