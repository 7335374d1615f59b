"""Pack tokenised documents into as few training sequences as possible.

Packing only depends on how many pieces there are of each length, so it is planned on that
histogram, which has no more rows than a sequence has tokens. First, pairs that provably
belong to some best packing are fixed (Martello and Toth's dominance criterion): a piece
whose best partner fills the sequence exactly, or that leaves room for one more piece at
most. What remains goes best-fit, longest first. The pieces themselves then look up their
places by length and rank.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.staging import Staging
from pulsegrid.sources.tables import read_table

CAPACITY = 4096
#: Token that closes every document.
END = 1
#: Memory for the words whose tokens a task remembers, at about 150 bytes a word besides its letters.
REMEMBERED_BYTES = 72 << 20
TEXTS_AT_ONCE = 250


_CLOSING = re.compile(rb"[.,](?<=[a-z][.,])(?=[ \n])")


def _words(text: bytes) -> list[bytes]:
    """Parts of a text that are tokenised by themselves."""
    if b"<|" in text:
        # Special tokens are spelled in lower case only.
        return text.split()
    return _CLOSING.sub(rb" \g<0>", text.lower()).split()


def encode_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, ranked: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. A document is the
    tokens of its text, special ones not added, and one end token; a null text is empty.
    Returns a row per piece: ``doc_id, piece`` (from 0)``, start`` (tokens of the document
    before it)``, length, ids`` (little-endian unsigned 32-bit numbers). With ``ranked`` the
    pieces also get the ranks by which :func:`pack_pieces` places them, so that no second
    Python process per core has to number them.

    The tokenizer lower-cases, drops white space and merges neither across it nor between
    a letter and a full stop or comma, so each different word is tokenised once and remembered.
    """
    width = 4
    end = np.array([END], "<u4").tobytes()

    def encode(batches):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        known: dict[bytes, bytes] = {}
        held = 0
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            texts = [_words(text or b"") for text in batch["text"].cast(pa.binary()).to_pylist()]
            if held > REMEMBERED_BYTES:
                known.clear()
                held = 0
            new = list(set().union(*texts).difference(known))
            held += 2 * sum(map(len, new)) + 150 * len(new)
            encoded = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, encoded))
            rows = []
            for doc_id, words in zip(batch["doc_id"].to_pylist(), texts):
                ids = b"".join(map(known.__getitem__, words)) + end
                rows += [(doc_id, k, k * capacity, len(part) // width, part)
                         for k, at in enumerate(range(0, len(ids), width * capacity))
                         for part in (ids[at:at + width * capacity],)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "piece", "start", "length", "ids"])

    def encode_ranked(batches):
        return _rank_pieces(encode(batches), capacity)

    fields = "doc_id bigint, piece bigint, start bigint, length bigint, ids binary"
    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(encode_ranked if ranked else encode, f"{fields}, {_RANKS}" if ranked else fields)
            .withColumn("piece", F.col("piece").cast("int")))


#: The task that numbered a piece, and its rank among the pieces of its length there.
_RANKS = "_part bigint, _rank bigint"


def _rank_pieces(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add the columns ``_RANKS`` to the pieces of a task."""
    seen = np.zeros(capacity + 1, np.int64)
    part = TaskContext.get().partitionId()
    for batch in batches:
        length = batch["length"].to_numpy()
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
        seen += np.bincount(length, minlength=capacity + 1)
        yield (batch.append_column("_part", pa.array(np.full(len(length), part, np.int64)))
               .append_column("_rank", pa.array(rank)))


class Slots(NamedTuple):
    """Places for pieces: ranks ``rank`` onwards of ``length`` lie ``per`` to a sequence."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    per: np.ndarray
    offset: np.ndarray


class _Plan:
    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.placed = np.zeros_like(counts)
        self.sequences = 0
        self.slots: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, sequences: int, per: int, first: int, offset: int) -> None:
        self.slots.append((length, int(self.placed[length]), first, per, offset))
        self.placed[length] += sequences * per
        self.counts[length] -= sequences * per

    def open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences


def _fix_dominating(plan: _Plan, capacity: int) -> None:
    """Fix every piece whose best company dominates all others, until none is left."""
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(plan.counts)[::-1].tolist():
            while plan.counts[length]:
                room = capacity - length
                plan.counts[length] -= 1
                fitting = np.flatnonzero(plan.counts[:room + 1])
                smallest = int(fitting[0]) if len(fitting) else 0
                second = smallest if smallest and plan.counts[smallest] > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
                partner = int(fitting[-1]) if len(fitting) else 0
                plan.counts[length] += 1
                if not partner:
                    n = int(plan.counts[length]) if 2 * length > capacity else 1
                    plan.place(length, n, 1, plan.open(n), 0)
                elif partner == room or smallest + second > room:
                    if partner == length:
                        n = int(plan.counts[length]) // 2
                        plan.place(length, n, 2, plan.open(n), 0)
                    else:
                        n = int(min(plan.counts[length], plan.counts[partner]))
                        first = plan.open(n)
                        plan.place(length, n, 1, first, 0)
                        plan.place(partner, n, 1, first, length)
                else:
                    break
                changed = True


def _best_fit(plan: _Plan, capacity: int) -> None:
    """Longest first, each piece into the fullest sequence that still takes it."""
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    has_room = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(plan.counts)[::-1].tolist():
        while left := int(plan.counts[length]):
            fitting = np.flatnonzero(has_room[length:])
            if len(fitting):
                room = length + int(fitting[0])
                first, n = rooms[room].pop()
            else:
                room = capacity
                n = max(1, left // (capacity // length))
                first = plan.open(n)
            per = min(room // length, left)
            used = min(n, left // per)
            plan.place(length, used, per, first, capacity - room)
            if n > used:
                rooms[room].append((first + used, n - used))
            has_room[room] = bool(rooms[room])
            rest = room - per * length
            if rest:
                rooms[rest].append((first, used))
                has_room[rest] = True


def plan_sequences(counts: np.ndarray) -> Slots:
    """Places for ``counts[length]`` pieces of each length, in sequences of ``len(counts) - 1`` tokens."""
    capacity = len(counts) - 1
    plan = _Plan(counts)
    _fix_dominating(plan, capacity)
    _best_fit(plan, capacity)
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 5)
    return Slots(*slots.T)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` needs ``length`` from 1 to ``capacity``; all its columns are kept.
    """
    staging = Staging(pieces.sparkSession, "packing")
    columns = [c for c in pieces.columns if c not in ("_part", "_rank")]
    fields = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)
    if "_rank" not in pieces.columns:
        pieces = pieces.mapInArrow(lambda batches: _rank_pieces(batches, capacity), f"{fields}, {_RANKS}")
    numbered = staging.put(pieces)
    by_part = numbered.groupBy("_part", "length").count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = staging.put(by_part.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))))

    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = plan_sequences(counts)
    keys = (slots.length << 48) + slots.rank

    def settle(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy() + batch["_before"].to_numpy()
            slot = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            nth = rank - slots.rank[slot]
            per = slots.per[slot]
            yield (batch.drop_columns(["_part", "_rank", "_before"])
                   .append_column("sequence_id", pa.array(slots.sequence[slot] + nth // per))
                   .append_column("offset", pa.array(slots.offset[slot] + nth % per * length)))

    return (numbered.join(by_part.drop("count"), ["_part", "length"])
            .select(*columns, "_part", "_rank", "_before")
            .mapInArrow(settle, f"{fields}, sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack documents; every piece keeps its token ``ids``."""
    return pack_pieces(encode_documents(docs, tokenizer_file, capacity, ranked=True), capacity)


def word_tokenizer(folder: str | None = None) -> str:
    """The lower-casing BPE vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the documents table lies, with a checksum of its tokens in their place."""
    pieces = encode_documents(read_table(spark, tables_dir, "documents"), word_tokenizer(), ranked=True)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
