"""Language identification by unigram pieces, summed over all ways to segment a word.

A fixed public vocabulary says which pieces exist; each language has its own probability
for every piece. The probability of a word is the sum over all its segmentations, found by
the forward algorithm, and a text is the product of its words. The probabilities are
learned by expectation maximisation, each pass one Spark job over counted words.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.staging import Staging, free_name
from pulsegrid.sources.tables import read_table

#: Labelled documents of each language that the model learns from, about; a larger
#: corpus is sampled by a hash of the document id.
TRAINING_ROWS = 1000
PASSES = 3
#: Tasks that share the work of a pass; the training words of any corpus fit them.
TRAINING_TASKS = 24
UNKNOWN = "und"
#: Longer words are scored in parts of this many letters.
WIDTH = 24
#: Added to every piece's expected count.
SMOOTHING = 0.1
#: Probability of a letter that is no piece by itself.
FLOOR = 1e-7
#: Memory for the words whose scores a task remembers, at about a hundred bytes a word besides its letters.
REMEMBERED_BYTES = 48 << 20
#: New words scored in one step.
WORDS_AT_ONCE = 8192
TEXTS_AT_ONCE = 250

_WORD = re.compile(r"[^\W\d_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_words(text: str | None) -> list[str]:
    """Runs of letters, lower-cased."""
    return _WORD.findall(text.lower()) if text else []


def load_pieces(model_file: str) -> list[str]:
    """The lower-case letter pieces of a SentencePiece vocabulary, with their word-start marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == p.lower() and re.fullmatch(r"▁?[^\W\d_]+|▁", p))


class Lattice:
    """Finds the vocabulary's pieces in many words at once."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.longest = max(map(len, pieces))
        self.size = len(pieces)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h + ord(c)) * int(_STEP) % (1 << 64)
        return h

    def parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of the words' parts, longest first, their lengths, and the word of each."""
        marked = ["▁" + (w if w.isalpha() else "".join(filter(str.isalpha, w))) for w in words]
        cut = [(i, w[at:at + WIDTH]) for i, w in enumerate(marked) for at in range(0, len(w), WIDTH)]
        cut.sort(key=lambda part: -len(part[1]))
        text = np.array([p for _, p in cut], f"<U{WIDTH}")
        return (text.view("<u4").reshape(len(cut), WIDTH).astype(np.uint64),
                np.array([len(p) for _, p in cut]), np.array([i for i, _ in cut]))

    def pieces_at(self, chars: np.ndarray, lengths: np.ndarray):
        """Yield ``(end, start, rows, piece)`` in order of ``end``: which rows have which piece between the two.

        A single letter that is no piece is given as ``size``.
        """
        running = np.zeros((WIDTH, len(chars)), np.uint64)
        for end in range(1, int(lengths.max(initial=0)) + 1):
            reach = int(np.searchsorted(-lengths, -end, "right"))
            letters = chars[:reach, end - 1]
            for start in range(max(0, end - self.longest), end):
                h = running[start, :reach]
                h += letters
                h *= _STEP
                rows = np.flatnonzero(self.seen[h >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, h[rows]), self.size - 1)
                same = self.hashes[at] == h[rows]
                rows, piece = rows[same], self.order[at[same]]
                if start == end - 1 and len(rows) < reach:
                    single = np.full(reach, self.size)
                    single[rows] = piece
                    rows, piece = np.arange(reach), single
                if len(rows):
                    yield end, start, rows, piece


def word_scores(lattice: Lattice, probabilities: np.ndarray, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language (one column each).

    ``probabilities`` has a row per piece and a last one for unknown letters.
    """
    chars, lengths, owner = lattice.parts(words)
    ways = np.zeros((WIDTH + 1, len(chars), probabilities.shape[1]))
    ways[0] = 1
    for end, start, rows, piece in lattice.pieces_at(chars, lengths):
        ways[end, rows] += ways[start, rows] * probabilities[piece]
    total = np.log(ways[lengths, np.arange(len(chars))])
    out = np.zeros((len(words), probabilities.shape[1]))
    np.add.at(out, owner, total)
    return out


def expected_pieces(lattice: Lattice, probabilities: np.ndarray, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words seen ``counts`` times, under one language's probabilities."""
    chars, lengths, owner = lattice.parts(words)
    steps = list(lattice.pieces_at(chars, lengths))
    forward = np.zeros((WIDTH + 1, len(chars)))
    forward[0] = 1
    every = np.arange(len(chars))
    backward = np.zeros_like(forward)
    backward[lengths, every] = 1
    for end, start, rows, piece in steps:
        forward[end, rows] += forward[start, rows] * probabilities[piece]
    weight = counts[owner] / forward[lengths, every]
    out = np.zeros(len(probabilities))
    for end, start, rows, piece in reversed(steps):
        inside = probabilities[piece] * backward[end, rows]
        backward[start, rows] += inside
        np.add.at(out, piece, forward[start, rows] * inside * weight[rows])
    return out


def _training_words(docs: DataFrame, rows: int) -> DataFrame:
    """``lang, word, n`` over about ``rows`` labelled documents of each language."""
    labelled = docs.where("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = labelled.join(share, "lang").where(place < F.col("share")).select("lang", "text")

    def count(batches):
        for batch in batches:
            found: dict[tuple[str, str], int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for word in letter_words(text):
                    found[lang, word] = found.get((lang, word), 0) + 1
            langs, words = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(found.values(), pa.int64())],
                names=["lang", "word", "n"])

    return (chosen.mapInArrow(count, "lang string, word string, n bigint")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Piece probabilities of every learned language."""

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray):
        self.lattice = Lattice(pieces)
        self.languages = languages
        rows = counts[:len(pieces)] + SMOOTHING
        self.probabilities = np.concatenate(
            (rows / rows.sum(0), np.full((1, len(languages)), FLOOR)))


def train(docs: DataFrame, model_file: str, rows: int = TRAINING_ROWS, passes: int = PASSES) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` of documents (``doc_id`` picks the sample).

    Rows without text or language are skipped.
    """
    staging = Staging(docs.sparkSession, "language-model")
    words = staging.put(_training_words(docs, rows))
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    pieces = load_pieces(model_file)
    model = LanguageModel(pieces, languages, np.ones((len(pieces), len(languages))))
    for _ in range(passes if languages else 0):
        expected = np.zeros((len(pieces), len(languages)))
        # At most one row for each language and piece.
        found = (words.repartition(TRAINING_TASKS, "word")
                 .mapInArrow(_expectation(model), "lang int, piece int, n double")
                 .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow())
        expected[found["piece"].to_numpy(), found["lang"].to_numpy()] = found["n"].to_numpy()
        model = LanguageModel(pieces, languages, expected)
    return model


def _expectation(model: LanguageModel):
    def expect(batches):
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            words, n = np.array(batch["word"].to_pylist(), object), batch["n"].to_numpy()
            for k, lang in enumerate(model.languages):
                own = np.flatnonzero(langs == lang)
                if len(own):
                    found = expected_pieces(model.lattice, model.probabilities[:, k], list(words[own]), n[own])
                    used = np.flatnonzero(found[:model.lattice.size])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(used), k, np.int32)), pa.array(used.astype(np.int32)), pa.array(found[used])],
                        names=["lang", "piece", "n"])

    return expect


def identify(docs: DataFrame, model: LanguageModel, pred: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the columns ``pred`` and ``score`` to documents, from their whole ``text`` alone.

    The score is the language's share of the text's probability, all languages being
    equally likely beforehand. A text that is null or has no letter is ``und`` with score
    0, and so is every text when nothing was learned.
    """
    def predict(batches):
        known: dict[str, int] = {}
        table, held = np.zeros((0, len(model.languages))), 0
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            texts = [letter_words(text) for text in batch["text"].to_pylist()]
            new = list(set().union(*texts).difference(known))
            if held > REMEMBERED_BYTES:
                known, table, held, new = {}, table[:0], 0, list(set().union(*texts))
            held += sum(map(len, new)) + 100 * len(new)
            if new:
                first = len(known)
                known.update(zip(new, range(first, first + len(new))))
                table = _grown(table, len(known))
                for at in range(0, len(new), WORDS_AT_ONCE):
                    some = new[at:at + WORDS_AT_ONCE]
                    table[first + at:first + at + len(some)] = word_scores(model.lattice, model.probabilities, some)
            names, scores = [], []
            for words in texts:
                if not model.languages or not any(c.isalpha() for w in words for c in w):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = table[np.fromiter(map(known.__getitem__, words), np.intp, len(words))].sum(0)
                best = int(total.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield (batch.append_column(pred, pa.array(names, pa.string()))
                   .append_column(score, pa.array(scores, pa.float64())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, `{pred}` string, `{score}` double")


def _grown(table: np.ndarray, rows: int) -> np.ndarray:
    """The table with room for so many rows, doubled when it is full."""
    if rows <= len(table):
        return table
    return np.concatenate((table, np.zeros((max(rows, 2 * len(table)) - len(table), table.shape[1]))))


def piece_vocabulary(folder: str | None = None) -> str:
    """The SentencePiece vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def keep_identified(docs: DataFrame, model_file: str, least: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with a score of ``least`` or more."""
    pred, score = (free_name(docs, name) for name in ("lang_pred", "lang_score"))
    judged = identify(docs, train(docs, model_file), pred, score)
    return judged.where((F.col(pred) != UNKNOWN) & (F.col(score) >= least)).drop(pred, score)


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = train(docs.where(~held_out), piece_vocabulary())
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
