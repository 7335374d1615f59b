"""Text to unit vectors with a pluggable encoder, run as Arrow-batched Python tasks.

An encoder is any object with a ``width`` and an ``encode(texts) -> ndarray``
method returning one row per text. The default, :class:`HashingEncoder`, needs
no model: signed feature hashing of lower-cased word tokens (Weinberger et al.,
2009), L2-normalised. It matches words rather than meaning; a sentence
encoder can be plugged in with the same interface.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType

from pulsegrid.functions.text import WHITE_SPACE_CLASS

EMBEDDING_WIDTH = 384
_TOKEN = re.compile(r"\w+", re.UNICODE)


class Encoder(Protocol):
    width: int

    def encode(self, texts: list[str]) -> np.ndarray: ...


class HashingEncoder:
    """Signed feature hashing of word tokens into ``width`` buckets, unit length.

    Deterministic across runs and machines (xxhash with a fixed seed). Text
    without word tokens hashes the empty token, so blank text still gets a
    unit vector.
    """

    def __init__(self, width: int = EMBEDDING_WIDTH, seed: int = 17):
        self.width = width
        self.seed = seed

    def encode(self, texts: list[str]) -> np.ndarray:
        words = [_TOKEN.findall((text or "").lower()) or [""] for text in texts]
        count = np.array(list(map(len, words)), np.int64)
        number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        hashes = np.array([xxhash.xxh64_intdigest(word, seed=self.seed) for word in number], np.uint64)
        bucket = (hashes % np.uint64(self.width)).astype(np.int64)
        used = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, int(count.sum()))
        cell = np.repeat(np.arange(len(texts)), count) * self.width + bucket[used]
        sign = np.where(hashes >> np.uint64(63) == 1, -1.0, 1.0)[used]
        vectors = np.bincount(cell, weights=sign, minlength=len(texts) * self.width).reshape(len(texts), self.width)
        # Where all signs cancel out, the first word stands for the text.
        empty = np.flatnonzero(~vectors.any(axis=1))
        vectors[empty, bucket[used[(np.cumsum(count) - count)[empty]]]] = 1.0
        return (vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]).astype(np.float32)


def check_width(encoder: Encoder, expected: int = EMBEDDING_WIDTH) -> None:
    if int(encoder.width) != expected:
        raise ValueError(f"encoder width {encoder.width} differs from the collection width {expected}")


def embed_column(df: DataFrame, key: str, text: str, encoder: Encoder,
                 key_type=StringType(), width: int = EMBEDDING_WIDTH) -> DataFrame:
    """``(key, embedding)`` for every row, encoded in Arrow batches on the executors."""
    check_width(encoder, width)
    schema = StructType([StructField(key, key_type), StructField("embedding", ArrayType(FloatType()))])

    def encode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            vecs = encoder.encode(pdf[text].tolist())
            if vecs.shape[1:] != (width,):
                raise ValueError(f"encoder returned width {vecs.shape[1:]}, expected {width}")
            yield pd.DataFrame({key: pdf[key], "embedding": list(vecs.astype(np.float32))})

    return df.select(key, text).mapInPandas(encode_batches, schema)


def with_embeddings(docs: DataFrame, encoder: Encoder | None = None, text: str = "text") -> DataFrame:
    """Add the column ``embedding``, the encoded ``text``; an existing one is replaced."""
    encoder = encoder or HashingEncoder()
    check_width(encoder)
    docs = docs.drop("embedding")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.asarray(encoder.encode(batch[text].to_pylist()), np.float32)
            if vectors.shape != (batch.num_rows, encoder.width):
                raise ValueError(f"encoder returned {vectors.shape}, expected {(batch.num_rows, encoder.width)}")
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * encoder.width
            yield batch.append_column("embedding", pa.ListArray.from_arrays(ends, vectors.ravel()))

    return docs.mapInArrow(encode_batches, StructType([*docs.schema.fields, StructField("embedding", ArrayType(FloatType()))]))


#: Encoded to tell encoders apart.
PROBE = "Which service had the highest p95 latency in prod on 2026-05-20?"


class ForeignEncoder(ValueError):
    """Vectors were written by another encoder than the one in use."""


def fingerprint(encoder: Encoder) -> list[float]:
    """What an encoder makes of one fixed text: equal for equal encoders, whatever they are called."""
    return [float(x) for x in encoder.encode([PROBE])[0]]


def require_encoder(encoder: Encoder, recorded: list[float] | None) -> None:
    """Raise :class:`ForeignEncoder` unless ``recorded`` is this encoder's fingerprint, up to rounding."""
    if recorded is None:
        raise ForeignEncoder("the collection does not say which encoder filled it")
    own = fingerprint(encoder)
    if len(own) != len(recorded) or not np.allclose(own, recorded, atol=1e-3):
        raise ForeignEncoder("the collection was filled by another encoder")


def not_blank(text: Column) -> Column:
    """False for NULL, empty or white-space-only text."""
    return text.isNotNull() & ~text.rlike(f"^{WHITE_SPACE_CLASS}*$")


def embed_documents(docs: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    return embed_column(docs, "id", "text", encoder or HashingEncoder())


def embed_questions(questions: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    live = questions.where(not_blank(F.col("query")))
    return embed_column(live, "query_id", "query", encoder or HashingEncoder(), key_type=LongType())


def normalize(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Unit-length float vectors (norm in double precision); a zero vector stays zero."""
    out = out or column
    sq = F.aggregate(F.col(column), F.lit(0.0).cast("double"),
                     lambda acc, x: acc + x.cast("double") * x.cast("double"))
    staged = df.withColumn("_norm", F.sqrt(sq))
    scaled = F.transform(F.col(column), lambda x: F.when(F.col("_norm") == 0, x.cast("double"))
                         .otherwise(x.cast("double") / F.col("_norm")).cast("float"))
    return staged.withColumn(out, scaled).drop("_norm")
