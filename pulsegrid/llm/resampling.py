"""Draw the documents that look most like a target text collection.

Every document is weighed by hashed word features: a bucket that the target fills more
often than the corpus speaks for a document, one that it fills less often against it.
Adding Gumbel noise to the weights and keeping the highest sums draws documents without
replacement, in proportion to their importance.

Texts are read a batch at a time. A batch is joined into one string with separators, one
regular expression pass finds its words, and the document offsets tell which word belongs
to which text and which runs of words would cross from one text into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.staging import Staging
from pulsegrid.sources.tables import read_table

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
MAX_WORDS = 1
#: Shorter documents are never drawn.
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Texts are joined up to about this many bytes; a longer text is read by itself.
JOINED_BYTES = 1 << 22
WORDS_AT_ONCE = 1 << 18
#: Words of lower-cased text: ASCII letters and digits, and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"


def _joined(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Consecutive texts as one string: the first text's number, where each begins, and the string."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    part = np.cumsum(sizes) // JOINED_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for first, last in zip(cuts, cuts[1:]):
        if first < last:
            starts = np.cumsum(sizes[first:last] + len(_SEPARATOR)) - sizes[first:last] - len(_SEPARATOR)
            yield first, starts, _SEPARATOR.join(t or b"" for t in texts.slice(first, last - first).to_pylist()).lower()


def word_features(texts: pa.Array, buckets: int, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(n, text, bucket)`` of all runs of ``n`` words, from 1 to ``max_words``; a null text has none.

    A run's bucket is the CRC-32 of its words joined by one space, modulo ``buckets``.
    """
    for first, starts, joined in _joined(texts.cast(pa.binary())):
        found = _WORD.finditer(joined)
        words: list[bytes] = []
        text = np.zeros(0, np.int64)
        while matches := list(islice(found, WORDS_AT_ONCE)):
            # The last words of the previous portion begin runs that end in this one.
            kept = min(len(words), max_words - 1)
            words = words[len(words) - kept:] + [m[0] for m in matches]
            at = np.fromiter((m.start() for m in matches), np.int64, len(matches))
            text = np.concatenate([text[len(text) - kept:], np.searchsorted(starts, at, "right") - 1])
            crc = list(map(zlib.crc32, words))
            spaced = [b" " + w for w in words] if max_words > 1 else []
            for n in range(1, min(max_words, len(words)) + 1):
                if n > 1:
                    crc = list(map(zlib.crc32, spaced[n - 1:], crc))
                new = slice(max(0, kept - n + 1), len(words) - n + 1)
                inside = text[new] == text[n - 1:][new]
                bucket = np.array(crc[new], np.int64) % buckets
                yield n, text[new][inside] + first, bucket[inside]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket, over all rows."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, bucket in word_features(batch["text"], buckets, max_words):
                total += np.bincount(bucket, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").where("n > 0")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a bucket is likelier in the target than in the corpus, in natural logarithms."""
    s_total, t_total, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_total + buckets) / ((s + 1.0) * (t_total + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, the same for a document in every run."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance(docs: DataFrame, gains: np.ndarray, max_words: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document.

    ``weight`` is the floored mean gain of a document's features, 0 without any.
    """
    buckets = len(gains)

    def weigh(batches):
        for batch in batches:
            rows = batch.num_rows
            n_words, n_features, total = (np.zeros(rows, np.int64) for _ in range(3))
            for n, text, bucket in word_features(batch["text"], buckets, max_words):
                found = np.bincount(text, minlength=rows)
                n_features += found
                if n == 1:
                    n_words += found
                total += np.bincount(text, weights=gains[bucket], minlength=rows).astype(np.int64)
            weight = total // np.maximum(n_features, 1)
            score = weight + np.array([_noise(i, seed) for i in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (n_words, n_features, weight, score))],
                names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")


def rank_highest(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add ``rank``, from 1, to the ``percent`` of documents with the highest scores; null for the others.

    Documents under ``min_words`` words neither count nor are drawn; ties go to the smaller
    id. Scores are whole thousandths, so there are only some ten thousand different ones
    however many documents there are: their counts tell where each score's ranks begin,
    and only documents of equal score are sorted together.
    """
    enough = F.col("n_words") >= min_words
    counts = scored.where(enough).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = int(counts["count"].sum()) * percent // 100
    counts["before"] = counts["count"].cumsum() - counts["count"]
    counts = counts[counts["before"] < drawn]
    begins = scored.sparkSession.createDataFrame(
        [(int(s), int(b)) for s, b in zip(counts["score"], counts["before"])], "score bigint, before bigint")
    ranked = scored.join(F.broadcast(begins), "score", "left")
    candidate = enough & F.col("before").isNotNull()
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    chosen = ranked.where(candidate).withColumn("rank", F.col("before") + place)
    chosen = chosen.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = ranked.where(~candidate).withColumn("rank", F.lit(None).cast("bigint"))
    return chosen.unionByName(rest).drop("before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, max_words: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh all documents against the ``target`` texts and rank those drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; further columns are
    ignored. A null or empty text has no features, weight 0, and is never drawn. Rows that
    repeat an id are weighed and ranked one by one. Returns ``doc_id, n_words, n_features,
    weight, score, rank``.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, max_words), bucket_counts(target, buckets, max_words))
    scored = Staging(docs.sparkSession, "resampling").put(importance(docs, gains, max_words, seed))
    return rank_highest(scored, percent, min_words).select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def corpus_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents table drawn for its likeness to the benchmark texts, with all weights."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
