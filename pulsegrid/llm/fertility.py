"""Quality rules on how well a public tokenizer copes with a text.

A vocabulary learned from ordinary text needs few tokens for ordinary text. Characters
per token, the share of single-byte fallbacks and the entropy of the tokens are measured
per document; a document is rejected when one of them lies outside the band that most
documents of its language (or script, where the language is unknown) fall into.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.language import piece_vocabulary
from pulsegrid.llm.staging import Staging
from pulsegrid.llm.words import shingles, text_words
from pulsegrid.sources.tables import read_table

#: A band reaches this many interquartile ranges beyond the quartiles.
REACH = 2.5
#: Bands are at least this wide on each side of the quartiles: characters per token, share, entropy.
LEAST = {"chars_per_token": 0.05, "byte_share": 0.02, "entropy": 0.05}
#: Shorter texts vary more; below this many words their bands widen with the square root.
STEADY_WORDS = 200

REMEMBERED_WORDS = 500_000
TEXTS_AT_ONCE = 250
_WHITE = b" \t\n\v\f\r"
_FOLLOWING = bytes(range(0x80, 0xC0))

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "n_tokens bigint, byte_share double, entropy double, script string")


def repeated_words(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words and those inside a window of ``size`` words that occurs twice or more in it."""
    total, repeated = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for words in text_words(texts, lower=False):
        rows = slice(words.first, words.first + words.rows)
        total[rows] = np.bincount(words.row, minlength=words.rows)
        window, at = shingles(words, size)
        row = words.row[at]
        order = np.lexsort((window, row))
        same = (window[order][1:] == window[order][:-1]) & (row[order][1:] == row[order][:-1])
        twice = np.zeros(len(order), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        inside = np.zeros(len(words.row), bool)
        for j in range(size):
            inside[at[twice] + j] = True
        repeated[rows] = np.bincount(words.row[inside], minlength=words.rows)
    return total, repeated


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def _script(word: str) -> str:
    """The script of a word's first letter, by its Unicode name; empty without one."""
    letter = next(filter(str.isalpha, word), None)
    return unicodedata.name(letter, "UNKNOWN").split()[0] if letter else ""


def measure(docs: DataFrame, model_file: str) -> DataFrame:
    """Add the columns of ``MEASURES`` to documents, from their whole ``text``; null counts as empty.

    The vocabulary never merges across white space, so each different word is tokenised
    once and remembered. ``entropy`` is relative to that of equally many different tokens.
    """
    def read(batches):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        is_byte = np.array([model.is_byte(i) for i in range(size)])
        known: dict[bytes, bytes] = {}
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            n_words, n_repeat = repeated_words(batch["text"])
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            split = [text.split() for text in texts]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list(set().union(*split).difference(known))
            known.update((w, np.array(ids, "<u2").tobytes())
                         for w, ids in zip(new, model.encode([w.decode() for w in new], num_threads=1)))
            rows = []
            for text, words in zip(texts, split):
                counts = np.bincount(np.frombuffer(b"".join(map(known.__getitem__, words)), "<u2"), minlength=size)
                n, used = int(counts.sum()), counts[counts > 0]
                entropy = float(np.log(n) - (used * np.log(used)).sum() / n) / np.log(n) if n > 1 else 0.0
                script = next(filter(None, (_script(w.decode()) for w in words)), "")
                rows.append((len(text.translate(None, _WHITE + _FOLLOWING)), len(text) - len(text.translate(None, b"#*$%&|<>")),
                             _repeated_lines(text), n, float(counts[is_byte].sum() / n) if n else 0.0, entropy, script))
            chars, symbols, lines, tokens, share, entropy, script = zip(*rows)
            for name, values in (("n_words", n_words), ("word_chars", chars), ("n_symbols", symbols), ("n_dup_lines", lines),
                                 ("n_repeat_words", n_repeat), ("n_tokens", tokens), ("byte_share", share),
                                 ("entropy", entropy), ("script", script)):
                batch = batch.append_column(name, pa.array(values))
            yield batch

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(read, f"{fields}, {MEASURES}")


def _within(name: str, low: bool, high: bool) -> Column:
    quartiles = F.col(f"{name}_quartiles")
    slack = F.greatest(REACH * (quartiles[1] - quartiles[0]), F.lit(LEAST[name]))
    slack = slack * F.greatest(F.lit(1.0), F.sqrt(STEADY_WORDS / F.greatest("n_words", F.lit(1))))
    inside = F.lit(True)
    if low:
        inside &= F.col(name) >= quartiles[0] - slack
    if high:
        inside &= F.col(name) <= quartiles[1] + slack
    return inside


def judge(docs: DataFrame, model_file: str) -> DataFrame:
    """Measure documents and decide which to keep.

    ``docs`` needs ``doc_id, text, lang``; other columns are ignored. ``base_failed`` marks
    texts under ten words or with more than a fifth of their words in repeated windows;
    they are not kept and do not shape the bands. A null text counts as empty. Returns
    ``doc_id``, the measures, ``chars_per_token, base_failed`` and ``kept``.
    """
    staging = Staging(docs.sparkSession, "fertility")
    measured = staging.put(
        measure(docs.select("doc_id", "text", "lang").withColumn("lang", F.col("lang").cast("string")), model_file)
        .drop("text")
        .withColumn("kind", F.coalesce("lang", "script")).drop("lang")
        .withColumn("chars_per_token", F.when(F.col("n_tokens") > 0, F.col("word_chars") / F.col("n_tokens")).otherwise(0.0))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    bands = measured.where("not base_failed").groupBy("kind").agg(
        *(F.percentile_approx(name, [0.25, 0.75], 1000).alias(f"{name}_quartiles") for name in LEAST))
    verdict = _within("chars_per_token", True, True) & _within("byte_share", False, True) & _within("entropy", True, False)
    return (measured.join(bands, "kind", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(verdict, F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "n_tokens", "chars_per_token", "byte_share", "entropy"))


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document of the documents table."""
    return judge(read_table(spark, tables_dir, "documents"), piece_vocabulary())
