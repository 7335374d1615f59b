"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into runs of bytes. Two tokens are linked where their bytes
overlap, and offsets where tokens of both end cut the text into groups. Both follow from
merging the two sorted lists of token ends. The merge is cut on its diagonals: a binary
search on each finds where the lists stand after so many ends, so that all pieces hold
equally many ends however long a text is, and none depends on another. Ends that a cut
separates are joined again afterwards.

Neither tokenizer merges across the space before a word, so each different word of a block
of texts is tokenised and aligned once, and texts are put together from their words.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.staging import Staging
from pulsegrid.sources.tables import read_table

#: Texts are aligned in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 23
#: Token ends merged in one piece.
PIECE_ENDS = 1 << 16

# Parts of a text that byte-level tokens never cross.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE_BEFORE_SPACE = re.compile(r"\s ")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= +\S)")


def split_words(text: str) -> list[str]:
    """Parts of a text, not empty, that are tokenised by themselves; a space belongs before each of them."""
    if text[0].isspace() or text[-1].isspace() or _SPACE_BEFORE_SPACE.search(text):
        return [part[1:] for part in _BEFORE_WORD.split(" " + text)]
    return text.split(" ")


class Tokens(NamedTuple):
    """The tokens of consecutive words: how many each word has, their ids and their sizes in bytes."""

    count: np.ndarray
    ids: np.ndarray
    size: np.ndarray


#: Tokenises words, each with a space before it, and tells which ones the tokens do not spell byte for byte.
Encoder = Callable[[list[str]], tuple[Tokens, np.ndarray]]


def _spelled(words: list[str], tokens: Tokens, pieces: list[bytes]) -> tuple[Tokens, np.ndarray]:
    wrong = np.zeros(len(words), bool)
    spelled = list(map(pieces.__getitem__, tokens.ids.tolist()))
    if b"".join(spelled) != " ".join(["", *words]).encode():
        ends = np.cumsum(tokens.count).tolist()
        wrong[:] = [b"".join(spelled[i:j]) != b" " + word.encode() for word, i, j in zip(words, [0, *ends], ends)]
    return tokens, wrong


def byte_level_encoder(tokenizer_file: str) -> Encoder:
    """The byte-level BPE vocabulary of a tokenizer file; special tokens are ordinary text."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        described = json.load(file)
    # Every byte has a printable stand-in: itself, or for the others the characters from 256 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    alphabet = {chr(b): b for b in shown}
    alphabet |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in alphabet.values())}
    special = {t["content"] for t in described["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, piece)): i for piece, i in described["model"]["vocab"].items() if piece not in special}
    model = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    sizes = np.array(list(map(len, pieces)))

    def encode(words: list[str]) -> tuple[Tokens, np.ndarray]:
        # Words are read in one string, which ends after a word whose closing white space would reach the next.
        cuts = [i + 1 for i, word in enumerate(words) if not word or word[-1].isspace()]
        ids = np.array([i for first, last in zip([0, *cuts], [*cuts, len(words)]) if first < last
                        for i in model.encode_ordinary(" " + " ".join(words[first:last]))], np.int64)
        word_ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy().astype(np.int64) + 1)
        ends = np.searchsorted(np.cumsum(sizes[ids]), word_ends, "right")
        return _spelled(words, Tokens(np.diff(ends, prepend=0), ids, sizes[ids]), pieces)

    return encode


def piece_encoder(model_file: str) -> Encoder:
    """A sentencepiece vocabulary, which adds the space before a word by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    sizes = np.array(list(map(len, pieces)))

    def encode(words: list[str]) -> tuple[Tokens, np.ndarray]:
        encoded = model.encode(words, num_threads=1)
        ids = np.array(list(chain.from_iterable(encoded)), np.int64)
        return _spelled(words, Tokens(np.array(list(map(len, encoded)), np.int64), ids, sizes[ids]), pieces)

    return encode


def diagonal_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` come before each ``piece``-th place of their merge; both sorted, ``a`` first when equal."""
    place = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(place - len(b), 0), np.minimum(place, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # Reading beyond the lists happens only where the search has ended.
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(place - middle - 1, 0, len(b) - 1)])
        low = np.where(taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return low, place - low


class Links(NamedTuple):
    """Overlapping tokens, in text order: their numbers, and whether a group ends with them."""

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> Links:
    """Link the tokens that end at the offsets ``a`` with those that end at ``b``; both cover the same bytes.

    Every stretch of bytes between two neighbouring ends lies in one token of each list, and
    two tokens share one such stretch at most, so each different end gives one link.
    """
    if not len(a):
        none = np.zeros(0, np.int64)
        return Links(none, none, none.astype(bool))
    at_a, at_b = diagonal_cuts(a, b, piece)
    found = []
    for a0, a1, b0, b1 in zip(at_a, at_a[1:], at_b, at_b[1:]):
        ends, times = np.unique(np.concatenate([a[a0:a1], b[b0:b1]]), return_counts=True)
        found.append((ends, a0 + np.searchsorted(a[a0:a1], ends), b0 + np.searchsorted(b[b0:b1], ends), times == 2))
    ends, link_a, link_b, closes = map(np.concatenate, zip(*found))
    # An end of both lists that was cut apart stands last in one piece and first in the next.
    twice = np.flatnonzero(ends[1:] == ends[:-1])
    closes[twice] = True
    keep = np.ones(len(ends), bool)
    keep[twice + 1] = False
    return Links(link_a[keep], link_b[keep], closes[keep])


class Words(NamedTuple):
    """Aligned words: counts, the text of their groups, and their links as pairs of ids."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    wrong: np.ndarray
    groups: list[bytes]
    pairs: np.ndarray


@cache
def _written(ids: int) -> list[bytes]:
    """Every id below ``ids`` as text with each of the marks that may follow it."""
    return [b"%d%c" % (i, mark) for i in range(ids) for mark in b",|;"]


def _group_texts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, words: np.ndarray) -> list[bytes]:
    """The groups of each word, as ``a1,a2|b1;``; ``last_a`` and ``last_b`` are each group's last tokens."""
    # Tokens of A stand behind those of B in earlier groups, tokens of B behind those of A in their own group too.
    place_a = np.arange(len(a)) + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))
    place_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    code = np.empty(len(a) + len(b), np.int64)
    code[place_a], code[place_b] = 3 * a, 3 * b
    code[place_a[last_a]] += 1
    code[place_b[last_b]] += 2
    ids = 1 << (int(code.max(initial=0)) // 3).bit_length()
    texts = list(map(_written(ids).__getitem__, code.tolist()))
    ends = np.cumsum(words).tolist()
    return [b"".join(texts[i:j]) for i, j in zip([0, *ends], ends)]


def align_words(words: list[str], encode_a: Encoder, encode_b: Encoder) -> Words:
    """Tokenise words twice and align both; a pair is ``id in A * 2**32 + id in B``."""
    (a, wrong_a), (b, wrong_b) = encode_a(words), encode_b(words)
    wrong = wrong_a | wrong_b
    if wrong.any():
        a, b = (Tokens(np.where(wrong, 0, t.count), *(v[np.repeat(~wrong, t.count)] for v in t[1:])) for t in (a, b))
    links = merge_ends(np.cumsum(a.size), np.cumsum(b.size))
    word = np.repeat(np.arange(len(words)), a.count)[links.a]
    return Words(a.count, b.count, np.bincount(word[links.closes], minlength=len(words)), np.bincount(word, minlength=len(words)),
                 wrong, _group_texts(a.ids, b.ids, links.a[links.closes], links.b[links.closes], a.count + b.count),
                 (a.ids[links.a] << 32) + b.ids[links.b])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i] .. start[i] + count[i] - 1`` for all ``i``, one after the other."""
    return np.arange(int(count.sum())) + np.repeat(start - np.cumsum(count) + count, count)


def _align_block(texts: pa.Array, encode_a: Encoder, encode_b: Encoder) -> tuple[dict, dict]:
    """The columns of a block's documents, and those of its one row about words and pairs."""
    split = [split_words(text) if text else [] for text in texts.to_pylist()]
    count = np.array(list(map(len, split)), np.int64)
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    used = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(count.sum()))
    del split
    words = align_words(list(number), encode_a, encode_b)
    row = np.repeat(np.arange(len(count)), count)
    if words.wrong.any():
        right = np.bincount(row[words.wrong[used]], minlength=len(count)) == 0
        used, row, count = used[right[row]], row[right[row]], np.where(right, count, 0)

    columns = {name: np.bincount(row, weights=getattr(words, name)[used], minlength=len(count)).astype(np.int64)
               for name in ("n_a", "n_b", "n_groups", "n_links")}
    ends = np.cumsum(count).tolist()
    columns["groups_sha256"] = [
        sha256(b"".join(map(words.groups.__getitem__, used[i:j].tolist()))[:-1]).hexdigest() if i < j else ""
        for i, j in zip([0, *ends], ends)]
    packed = used.astype("<u4")
    columns["words"] = [packed[i:j].tobytes() for i, j in zip([0, *ends], ends)]

    # Documents that hold each pair: every word of a document once, then every pair of these.
    pairs, pair = np.unique(words.pairs, return_inverse=True)
    first = np.cumsum(words.n_links) - words.n_links
    owner, word = np.divmod(_distinct(row * len(number) + used), max(1, len(number)))
    held = _distinct(np.repeat(owner, words.n_links[word]) * len(pairs) + pair[_ranges(first[word], words.n_links[word])])
    docs = np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
    return columns, {"pairs": pairs, "docs": docs, "word_links": words.n_links.astype("<u4").tobytes(),
                     "link_pairs": pair.astype("<u4").tobytes()}


ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("words", pa.binary()), ("block", pa.int64()), ("pairs", pa.list_(pa.int64())),
    ("docs", pa.list_(pa.int64())), ("word_links", pa.binary()), ("link_pairs", pa.binary())])
COUNTED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows regrouped to about ``BLOCK_BYTES`` of text."""
    held, number, size = [], 0, 0
    for batch in batches:
        ends = size + np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64))
        block = ends // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if first < last:
                if held and block[first] != number:
                    yield pa.Table.from_batches(held)
                    held = []
                number = block[first]
                held.append(batch.slice(first, last - first))
                size = int(ends[last - 1])
    if held:
        yield pa.Table.from_batches(held)


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers over the whole text of every document.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Returns per document
    the tokens of both (``n_a, n_b``), ``n_groups, n_links, groups_sha256`` (of the ids of
    all groups), ``n_best``: links whose pair of ids is held by more documents than, or as
    many as, any other pair with the same first id, and ``count_sum``: over all links, the
    documents that hold the pair. Texts that are null, empty or not spelled byte for byte by
    both tokenizers have no tokens. Rows that repeat an id are documents of their own.

    Pair counts are looked up once for a whole block of documents, never for every link.
    """
    staging = Staging(docs.sparkSession, "token-alignment")

    def align(batches):
        encode_a, encode_b = byte_level_encoder(byte_level_file), piece_encoder(piece_file)
        for n, block in enumerate(_blocks(batches)):
            columns, about = _align_block(block["text"], encode_a, encode_b)
            name = [(TaskContext.get().partitionId() << 32) + n]
            for rows in ({"doc_id": block["doc_id"].combine_chunks(), **columns, "block": name * block.num_rows},
                         {"block": name, **{k: [v] for k, v in about.items()}}):
                size = len(rows["block"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(size, f.type) for f in ALIGNED], schema=ALIGNED)

    aligned = staging.put(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, words binary, "
               "block bigint, pairs array<bigint>, docs array<bigint>, word_links binary, link_pairs binary"))
    held = (aligned.where("pairs is not null")
            .select(F.col("block").alias("in_block"), F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "held"))
            .select("in_block", "place", F.col("held.pairs").alias("pair"), F.col("held.docs").alias("docs")))
    of_first_id = Window.partitionBy(F.shiftright("pair", 32))
    counts = staging.put(held.groupBy("pair").agg(F.sum("docs").alias("n"))
                         .withColumn("best", F.col("n") == F.max("n").over(of_first_id)))
    wanted = held.join(counts, "pair").select("in_block", "place", "n", "best")

    def count(documents: pa.Table, found: pa.Table) -> pa.Table:
        n, best = np.zeros(found.num_rows, np.int64), np.zeros(found.num_rows, np.int64)
        place = found["place"].to_numpy()
        n[place], best[place] = found["n"].to_numpy(), found["best"].to_numpy()
        about = documents.filter(pc.is_valid(documents["word_links"]))
        documents = documents.filter(pc.is_null(documents["word_links"]))
        links = np.frombuffer(about["word_links"][0].as_py(), "<u4")
        pair = np.frombuffer(about["link_pairs"][0].as_py(), "<u4")
        word = np.repeat(np.arange(len(links)), links)
        of_word = [np.bincount(word, weights=v[pair], minlength=len(links)).astype(np.int64) for v in (best, n)]
        sums = [[int(v[np.frombuffer(words, "<u4")].sum()) for words in documents["words"].to_pylist()] for v in of_word]
        return (documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
                .append_column("n_best", pa.array(sums[0], pa.int64())).append_column("count_sum", pa.array(sums[1], pa.int64()))
                .append_column("groups_sha256", documents["groups_sha256"]))

    return aligned.drop("pairs", "docs").groupBy("block").cogroup(wanted.groupBy("in_block")).applyInArrow(count, COUNTED)


def corpus_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over the documents table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, tables_dir, "documents"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
