"""Remove lines that repeat an earlier line, exactly or nearly.

This is an exact set-similarity join over the word sets of lines. Words are ordered by
rarity; two lines that overlap enough must then share a word among the first few of each,
so only those are joined. Pairs of too different length, of places that leave too few
words to share, or of too different parity bitmaps are dropped before the full word sets
are compared, and two lines with the same rarest word are compared only there. None of these
filters can lose a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.staging import Staging, free_name
from pulsegrid.llm.words import Words, mix, row_bounds, text_words
from pulsegrid.sources.tables import read_table

#: Lines of fewer words are everyday fragments and stay in the documents.
MIN_WORDS = 5
#: Jaccard similarity of word sets, in percent, from which two lines count as the same.
PERCENT = 80

#: Cells of the frequency table that orders words by rarity. Words that share a cell
#: share a rank and are ordered by their hashes, so the join is exact at any size.
CELLS = 1 << 22
_SLICES = 64
#: Groups of words that travel together in the join.
_BUCKETS = 1024
#: Lines of one word that are compared in one piece of work, at most about twice as many.
SLICE_LINES = 2048
#: Words looked up in one step of the exact comparison.
WORDS_AT_ONCE = 1 << 21

POSTING = np.dtype([("word", "<u8"), ("line", "<u8"), ("parity", "<u8", 2), ("rarest", "<u8"), ("size", "<i4"), ("place", "<i4")])


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of a column of texts, the text each belongs to, and its number there."""
    lists = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    row = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    return lists.flatten(), row, np.arange(len(row)) - row_bounds(row, len(texts))[row]


def _line_ids(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and a 64-bit name of the word sequence, for every line of a block."""
    bounds = row_bounds(words.row, words.rows)
    place = np.arange(len(words.row)) - bounds[words.row]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.hash + place.astype(np.uint64)))))
    size = np.diff(bounds)
    return size, mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64))


def word_ranks(docs: DataFrame) -> np.ndarray:
    """How common each cell of words is, as one byte: 0 for a word seen once, then a logarithm.

    The table has a fixed size whatever the input, so the driver and every task can hold it.
    """
    width = CELLS // _SLICES

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for words in text_words(batch["text"]):
                total += np.bincount((words.hash & np.uint64(CELLS - 1)).astype(np.intp), minlength=CELLS)
        parts = total.reshape(_SLICES, width)
        used = [np.flatnonzero(part).astype(np.int32) for part in parts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_SLICES), pa.int32()), pa.array([u.tobytes() for u in used], pa.binary()),
             pa.array([part[u].tobytes() for part, u in zip(parts, used)], pa.binary())],
            names=["slice", "cells", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells, counts in zip(*(batch[c].to_pylist() for c in ("slice", "cells", "counts"))):
                part = total.setdefault(k, np.zeros(width, np.int64))
                part[np.frombuffer(cells, np.int32)] += np.frombuffer(counts, np.int64)
        ranks = [np.minimum(8 * np.log2(np.maximum(t, 1)), 255).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(ranks, pa.binary())],
                                         names=["slice", "ranks"])

    slices = (docs.select("text").mapInArrow(count, "slice int, cells binary, counts binary")
              .repartition("slice").mapInArrow(add, "slice int, ranks binary").collect())
    ranks = np.zeros(CELLS, np.uint8)
    for r in slices:
        ranks[r["slice"] * width:(r["slice"] + 1) * width] = np.frombuffer(r["ranks"], np.uint8)
    return ranks


def _parity_bits(word: np.ndarray) -> np.ndarray:
    """Each word's bit in a bitmap of 128; a set's bitmap is the exclusive or of its words'."""
    bit, high = np.uint64(1) << (word >> np.uint64(58)), word >> np.uint64(57) & np.uint64(1)
    return np.stack((bit * (np.uint64(1) - high), bit * high), axis=1)


def _rarest_first(line: np.ndarray, rank: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The order by line, rank and word."""
    if not len(line) or line.max() < 1 << 21:
        # One number holds all three but the last bits of the word, which hardly ever decide.
        key = line.astype(np.uint64) << np.uint64(43) | rank.astype(np.uint64) << np.uint64(35) | word >> np.uint64(29)
        order = np.argsort(key)
        key, sorted_word = key[order], word[order]
        if not ((key[1:] == key[:-1]) & (sorted_word[1:] != sorted_word[:-1])).any():
            return order
    return np.lexsort((word, rank, line))


def _postings(words: Words, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The rarest words of every different line of a block.

    Each line gives as many as a similar line may lack, and one more.
    """
    n_words, ids = _line_ids(words)
    _, first = np.unique(ids, return_index=True)
    chosen = np.zeros(words.rows, bool)
    chosen[first] = n_words[first] > 0
    pick = chosen[words.row]
    line, word = words.row[pick], words.hash[pick]
    rank = ranks[(word & np.uint64(CELLS - 1)).astype(np.intp)]
    order = _rarest_first(line, rank, word)
    line, word, rank = line[order], word[order], rank[order]
    fresh = np.ones(len(line), bool)
    fresh[1:] = (line[1:] != line[:-1]) | (word[1:] != word[:-1])
    line, word, rank = line[fresh], word[fresh], rank[fresh]

    bounds = row_bounds(line, words.rows)
    size = np.diff(bounds)
    parity = np.concatenate((np.zeros((1, 2), np.uint64), np.bitwise_xor.accumulate(_parity_bits(word))))
    parity = parity[bounds[1:]] ^ parity[bounds[:-1]]
    place = np.arange(len(line)) - bounds[line]
    prefix = size - -(-percent * size // 100) + 1
    # A word seen once in all texts joins nothing.
    use = (place < prefix[line]) & (rank > 0)
    line, word = line[use], word[use]
    out = np.empty(len(line), POSTING)
    for name, values in (("word", word), ("line", ids[line]), ("parity", parity[line]), ("rarest", word[np.searchsorted(line, line)]),
                         ("size", size[line]), ("place", place[use])):
        out[name] = values
    return out


def _with_partner(found: np.ndarray, percent: int) -> np.ndarray:
    """The postings that pass all filters together with another line's posting of the same word.

    Postings are sorted by word and size and compared at growing distance, so memory
    stays in proportion to the postings however many lines share a word.
    """
    found = found[np.lexsort((found["line"], found["size"], found["word"]))]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found["word"][1:] != found["word"][:-1]) | (found["line"][1:] != found["line"][:-1])
    found = found[fresh]
    word, _, parity, rarest, size, place = (found[name] for name in POSTING.names)
    group = np.cumsum(np.concatenate((np.zeros(1, np.int64), word[1:] != word[:-1]))) if len(word) else word
    met = np.zeros(len(found), bool)
    a, distance = np.arange(len(found)), 1
    while len(a):
        a = a[a + distance < len(found)]
        b = a + distance
        near = (word[a] == word[b]) & (100 * size[a] >= percent * size[b])
        a, b = a[near], b[near]
        ok = _may_match(size[a], size[b], place[a], place[b], parity[a] ^ parity[b], percent)
        ok &= (rarest[a] != rarest[b]) | (rarest[a] == word[a])
        met[a[ok]] = met[b[ok]] = True
        distance += 1
        if distance & (distance - 1) == 0:
            # Words all of whose lines have a partner need no more comparisons.
            a = a[np.bincount(group, ~met)[group[a]] > 0]
    return found[met]


def _may_match(size_a, size_b, place_a, place_b, differing, percent: int) -> np.ndarray:
    """Whether word sets of these sizes can be similar, given a shared word's places and the parities' difference."""
    total = size_a + size_b
    overlap = -(-percent * total // (100 + percent))
    bits = np.bitwise_count(differing)
    return (bits[:, 0] + bits[:, 1] <= total - 2 * overlap) & (
        np.minimum(size_a - place_a, size_b - place_b) >= overlap)


def _meetings(docs: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """``word, name``: lines that may be similar to another one with the same rare word."""
    def spread(batches):
        for batch in batches:
            lines, _, _ = _split(batch["text"])
            found = np.concatenate([np.zeros(0, POSTING), *(_postings(w, ranks, percent) for w in text_words(lines))])
            bucket = (found["word"] % np.uint64(_BUCKETS)).astype(np.intp)
            order = np.argsort(bucket, kind="stable")
            found, bounds = found[order], row_bounds(bucket[order], _BUCKETS)
            used = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()),
                 pa.array([found[bounds[k]:bounds[k + 1]].tobytes() for k in used], pa.binary())],
                names=["bucket", "postings"])

    def join(batches):
        held = [np.frombuffer(p, POSTING) for batch in batches for p in batch["postings"].to_pylist()]
        if held:
            found = _with_partner(np.concatenate(held), percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[name].copy().view(np.int64)) for name in ("word", "line")], names=["word", "name"])

    return (docs.select("text").mapInArrow(spread, "bucket int, postings binary")
            .repartition("bucket").mapInArrow(join, "word bigint, name bigint"))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, n_words, name`` of every line that holds a word."""
    def read(batches):
        for batch in batches:
            lines, row, number = _split(batch["text"])
            ids = batch["doc_id"].to_numpy()
            for words in text_words(lines):
                size, name = _line_ids(words)
                used = np.flatnonzero(size)
                at = used + words.first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[at]]), pa.array(number[at], pa.int64()), pa.array(size[used], pa.int64()),
                     pa.array(name[used].view(np.int64))], names=["doc_id", "line", "n_words", "name"])

    return docs.mapInArrow(read, "doc_id bigint, line bigint, n_words bigint, name bigint")


def _word_sets(docs: DataFrame, wanted: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``name, doc_id, line, words``: the whole word set of each wanted line (``name, doc_id, line``), rarest first."""
    by_doc = wanted.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line", "name"))).alias("wanted"))

    def gather(batches):
        for batch in batches:
            lines, row, _ = _split(batch["text"])
            bounds = row_bounds(row, batch.num_rows)
            parent = pc.list_parent_indices(batch["wanted"]).to_numpy(zero_copy_only=False)
            pairs = batch["wanted"].flatten()
            number, name = pairs.field("line").to_numpy(), pairs.field("name").to_numpy()
            doc_id, at = batch["doc_id"].to_numpy()[parent], bounds[parent] + number
            # Where several texts have one id, the line may be another text's.
            inside = at < bounds[parent + 1]
            number, name, doc_id, at = number[inside], name[inside], doc_id[inside], at[inside]
            for words in text_words(lines.take(pa.array(at))):
                part = slice(words.first, words.first + words.rows)
                own = np.flatnonzero(_line_ids(words)[1].view(np.int64) == name[part])
                cut = row_bounds(words.row, words.rows)
                sets = []
                for k in own:
                    distinct = np.unique(words.hash[cut[k]:cut[k + 1]])
                    rank = ranks[(distinct & np.uint64(CELLS - 1)).astype(np.intp)]
                    sets.append(distinct[np.argsort(rank, kind="stable")].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[part][own]), pa.array(doc_id[part][own]), pa.array(number[part][own]),
                     pa.array(sets, pa.binary())], names=["name", "doc_id", "line", "words"])

    return (docs.join(by_doc, "doc_id").select("doc_id", "text", "wanted")
            .mapInArrow(gather, "name bigint, doc_id bigint, line bigint, words binary").dropDuplicates(["name"]))


class _Members:
    """Tells which numbers belong to a set of well-mixed 64-bit numbers."""

    def __init__(self, members: np.ndarray):
        bits = max((4 * len(members)).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros(1 << bits, np.uint64)
        self.slots[members >> self.shift] = members
        # A slot keeps one of its members.
        self.others = np.sort(members[self.slots[members >> self.shift] != members])

    def has(self, numbers: np.ndarray) -> np.ndarray:
        held = self.slots[numbers >> self.shift]
        found = held == numbers
        if len(self.others):
            unsure = np.flatnonzero(~found & (held != 0))
            wanted = numbers[unsure]
            found[unsure] = self.others[np.minimum(np.searchsorted(self.others, wanted), len(self.others) - 1)] == wanted
        return found


def _links(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Links of lines that meet at a word, summed up for each line.

    A pair counts only at the rarest word that both lines have, and in one tile of it.
    """
    tile, word, part, alone, doc_id, line = (
        rows[c].to_numpy() for c in ("tile", "word", "slice", "alone", "doc_id", "line"))
    sets = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    size = np.array([len(w) for w in sets])
    start = np.cumsum(size) - size
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(size)), size)
    place = np.flatnonzero(flat == word.view(np.uint64)[owner]) - start
    parity = np.bitwise_xor.reduceat(_parity_bits(flat), start)
    # A line's own number is mixed into its words.
    own = mix(np.arange(1, len(size) + 1, dtype=np.uint64))
    members = _Members(flat ^ own[owner])

    by_age = np.lexsort((line, doc_id))
    age = np.empty(len(size), np.int64)
    age[by_age] = np.arange(len(size))
    n_links, earliest = np.zeros(len(size), np.int64), np.full(len(size), len(size))
    order = np.lexsort((size, tile))
    at, distance = np.arange(len(size)), 1
    while len(at):
        at = at[at + distance < len(size)]
        a, b = order[at], order[at + distance]
        near = (tile[a] == tile[b]) & (100 * size[a] >= percent * size[b])
        at, a, b = at[near], a[near], b[near]
        ok = _may_match(size[a], size[b], place[a], place[b], parity[a] ^ parity[b], percent)
        # A tile of two slices leaves pairs within one slice to that slice's own tile.
        ok &= (part[a] != part[b]) | alone[a]
        a, b = a[ok], b[ok]
        cuts = np.flatnonzero(np.diff(np.cumsum(size[a]) // WORDS_AT_ONCE)) + 1
        for a, b in zip(np.split(a, cuts), np.split(b, cuts)):
            pair = np.repeat(np.arange(len(a)), size[a])
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(size[a]) - size[a], size[a])
            shared = members.has(flat[start[a][pair] + nth] ^ own[b][pair])
            both = np.bincount(pair, shared, len(a))
            earlier = np.bincount(pair, shared & (nth < place[a][pair]), len(a))
            linked = (earlier == 0) & (100 * both >= percent * (size[a] + size[b] - both))
            for x, y in ((a[linked], b[linked]), (b[linked], a[linked])):
                n_links += np.bincount(x, minlength=len(size))
                np.minimum.at(earliest, x, age[y])
        distance += 1
    used = np.flatnonzero(n_links)
    first = by_age[earliest[used]]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["name"].to_numpy()[used]), pa.array(n_links[used]), pa.array(doc_id[first]), pa.array(line[first])],
        names=["name", "n_links", "doc_id", "line"])


def _linked(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``name, n_links, linked``: each linked line's number of links and its earliest partner's place.

    Lines that share a very common word are dealt into slices, and every two slices meet in
    a task's tile of their own, so no tile grows with the word.
    """
    slices = meetings.groupBy("word").agg(F.ceil(F.count("*") / SLICE_LINES).cast("int").alias("slices"))
    tiles = (meetings.join(slices, "word")
             .withColumn("slice", F.pmod(F.xxhash64("name"), F.col("slices")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select("name", "word", "slice", (F.col("slice") == F.col("other")).alias("alone"),
                     F.xxhash64("word", F.least("slice", "other"), F.greatest("slice", "other")).alias("tile")))
    dealt = tiles.join(sets, "name").repartition("tile").sortWithinPartitions("tile")

    def compare(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tile = batch["tile"].to_numpy()
            cut = int(np.searchsorted(tile, tile[-1]))
            if cut or (held and held[-1]["tile"][-1].as_py() != tile[-1]):
                yield _links(pa.Table.from_batches([*held, batch.slice(0, cut)]), percent)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _links(pa.Table.from_batches(held), percent)

    return (dealt.mapInArrow(compare, "name bigint, n_links bigint, doc_id bigint, line bigint")
            .groupBy("name").agg(F.sum("n_links").alias("n_links"), F.min(F.struct("doc_id", "line")).alias("linked")))


def _judged_lines(docs: DataFrame, percent: int) -> DataFrame:
    """The rows of :func:`repeated_lines`, with each line's ``name``."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null and text is not null")
    staging = Staging(docs.sparkSession, "repeated-lines")
    lines = staging.put(_lines(docs))
    ranks = word_ranks(docs)
    meetings = staging.put(_meetings(docs, ranks, percent))
    firsts = staging.put(lines.groupBy("name").agg(F.min(F.struct("doc_id", "line")).alias("first")))
    wanted = firsts.join(meetings.select("name").distinct(), "name").select("name", "first.doc_id", "first.line")
    linked = _linked(meetings, staging.put(_word_sets(docs, wanted, ranks)), percent)
    judged = firsts.join(linked, "name", "left").select("name", F.least("first", "linked").alias("first"), "n_links")
    return lines.join(judged, "name").select(
        "name", "doc_id", "line", "n_words", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"),
        (F.col("first") == F.struct("doc_id", "line")).alias("kept"))


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Judge every line that holds a word: one row per document and line.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored, null ids left out.
    Texts are split at line feeds and words compared with A-Z lower-cased. A line is a
    repeat when an earlier one (by document id, then line number) has a word set whose
    Jaccard similarity is ``percent`` or more. Returns ``doc_id, line`` (from 0)``, n_words,
    n_links`` (other different lines like it)``, first_doc_id, first_line`` (the earliest
    line like it, or itself) and ``kept``. Where several texts have one id, all their lines
    are judged, and equal lines at one place of them count as the same line.
    """
    return _judged_lines(docs, percent).drop("name")


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their repeated lines of ``min_words`` or more.

    A document that would lose ``percent`` of its words or more is itself a copy of earlier
    texts and goes whole, so no scraps of copies stay. Documents without words, text or id
    stay as they are. Where there is a column ``n_chars``, it follows the new text.
    """
    gone = _judged_lines(docs, percent).where(~F.col("kept") & (F.col("n_words") >= min_words))
    key, cuts = (free_name(docs, name) for name in ("cut_id", "cut_lines"))
    gone = gone.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set(F.struct("line", "name")).alias(cuts))

    def cut(batches):
        for batch in batches:
            place = batch.schema.get_field_index("text")
            listed = batch[cuts]
            affected = np.flatnonzero(pc.and_(listed.is_valid(), batch["text"].is_valid()).to_numpy(zero_copy_only=False))
            texts, stays = batch["text"].to_pylist(), np.ones(batch.num_rows, bool)
            lines, row, number = _split(batch["text"].take(pa.array(affected)))
            size, name = np.zeros(len(lines), np.int64), np.zeros(len(lines), np.uint64)
            for words in text_words(lines):
                part = slice(words.first, words.first + words.rows)
                size[part], name[part] = _line_ids(words)
            bounds = row_bounds(row, len(affected))
            for k, at in enumerate(affected.tolist()):
                own = slice(bounds[k], bounds[k + 1])
                # A line is known by place and words, as another text may have the same id.
                repeated = {(c["line"], c["name"]) for c in listed[at].as_py()}
                out = np.array([pair in repeated for pair in zip(number[own].tolist(), name[own].view(np.int64).tolist())])
                stays[at] = 100 * size[own][out].sum() < percent * max(size[own].sum(), 1)
                texts[at] = "\n".join(x for x, gone in zip(texts[at].split("\n"), out) if not gone)
            yield batch.set_column(place, "text", pa.array(texts, pa.string())).filter(pa.array(stays))

    joined = docs.join(gone, docs["doc_id"] == gone[key], "left").drop(key)
    out = joined.mapInArrow(cut, joined.schema).drop(cuts)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def corpus_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents table, with its earliest like."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
