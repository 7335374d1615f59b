"""Search that weighs the words of a question as well as its vector.

Rare words of the question count most, and less in long documents (the BM25 rule). The
sum is set against the question's best one, which is known only after all documents were
seen, so blocks of questions and documents meet twice: first for the best sum of words
of each question, then for the documents with the best mean of both values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.operators.search import (
    DISTANCES_AT_ONCE, FILTER_FIELDS, filter_codes, filter_tests, join_blocks, rough_product, squared_distances, vectors_of)

WORD = r"[\p{L}\p{Nd}_-]+"
#: Scores this close count as equal.
TIE = 1e-9

HITS = "query_id bigint, id string, score double, lexical double, vector double, k int"


def words_of(text: Column) -> Column:
    """The words of a text in lower case, repeats included; none for a missing text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


def _word_values(documents: pa.Table, average: float) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
    """Postings of a block: each word's number, where its postings begin, their documents and values."""
    words = documents["words"].combine_chunks()
    length = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    coded = pc.dictionary_encode(words.flatten())
    numbers = {w: i for i, w in enumerate(coded.dictionary.to_pylist())}
    pair, count = np.unique(coded.indices.to_numpy().astype(np.int64) * len(length) + np.repeat(np.arange(len(length)), length), return_counts=True)
    word, document = np.divmod(pair, len(length))
    value = 2.2 * count / (count + 0.3 + 0.9 * length[document] / average)
    return numbers, np.searchsorted(word, np.arange(len(numbers) + 1)), document, value


def _lexical(questions: pa.Table, documents: pa.Table, average: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some questions at a time: the first one's place, their sums of words, and which documents pass their filters."""
    numbers, bounds, document, value = _word_values(documents, average)
    tests, codes = filter_codes(questions, documents)
    terms = questions["terms"].to_pylist()
    at_once = max(1, DISTANCES_AT_ONCE // documents.num_rows)
    for first in range(0, len(terms), at_once):
        some = terms[first:first + at_once]
        total = np.zeros((len(some), documents.num_rows))
        for row, asked in zip(total, some):
            for term in sorted(asked, key=lambda t: t["word"]):
                number = numbers.get(term["word"])
                if number is not None:
                    found = slice(bounds[number], bounds[number + 1])
                    row[document[found]] += term["weight"] * value[found]
        test = tests[first:first + at_once, None]
        yield first, total, ((test == -1) | (test == codes)).all(2)


def _best_words(questions: pa.Table, documents: pa.Table, average: float) -> pa.Table:
    """The best sum of words of each question in a block of documents."""
    best = [np.zeros(0)]
    if documents.num_rows:
        best += [np.where(passes, total, 0).max(1) for _, total, passes in _lexical(questions, documents, average)]
    best = np.concatenate(best)
    return pa.table({"query_id": questions["query_id"].slice(0, len(best)), "best": best})


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; NaN where there is none."""
    known = column.is_valid().to_numpy()
    if known.all():
        return vectors_of(column)
    out = np.full((len(column), width), np.nan, column.type.value_type.to_pandas_dtype())
    if known.any():
        out[known] = vectors_of(column.filter(pa.array(known)))
    return out


def _best_hits(questions: pa.Table, documents: pa.Table, average: float) -> pa.Table:
    """The ``k`` best documents of a block for each question of a block."""
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0), np.zeros(0))]
    if questions.num_rows and documents.num_rows:
        ids = documents["id"].to_pylist()
        # Python orders texts by code point.
        by_id = np.array(sorted(range(len(ids)), key=ids.__getitem__))
        width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() or 0 for t in (questions, documents))
        asked, held, error = rough_product(_matrix(questions["embedding"], width), _matrix(documents["embedding"], width)[by_id])
        documents = documents.drop_columns("embedding").take(by_id)
        k, best = questions["k"].to_numpy(), questions["best"].to_numpy()
        square = np.einsum("ij,ij->i", held, held)
        longest = np.fmax.reduce(square, initial=0)
        for first, total, passes in _lexical(questions, documents, average):
            some = slice(first, first + len(total))
            lexical = total / np.where(best[some] > 0, best[some], 1)[:, None]
            own = np.einsum("ij,ij->i", asked[some], asked[some])
            near = 1 - (square + own[:, None] - 2 * asked[some] @ held.T) / 2
            score = np.where(passes, (lexical + np.nan_to_num(near)) / 2, -np.inf)
            most = min(int(k[some].max()), len(held))
            # Vectors are compared in rounded steps here; what may still be among the best is measured exactly.
            reach = -np.partition(-score, most - 1, axis=1)[:, most - 1]
            reach -= 2 * TIE + error * np.nan_to_num(longest + own)
            q, d = np.nonzero((score >= reach[:, None]) & (score > -np.inf))
            exact = squared_distances(asked, held, first + q, d)
            vector, lexical = np.nan_to_num(1 - exact / 2), lexical[q, d]
            score = (lexical + vector) / 2
            order = np.lexsort((d, -np.floor(score / TIE + 0.5), q))
            order = order[np.arange(len(q)) - np.searchsorted(q, q) < k[first + q]]
            found.append((first + q[order], d[order], score[order], lexical[order], vector[order]))
    q, d, score, lexical, vector = map(np.concatenate, zip(*found))
    return pa.table({"query_id": questions["query_id"].take(q), "id": documents["id"].take(d), "score": score, "lexical": lexical,
                     "vector": vector, "k": questions["k"].take(q)})


def hybrid_hits(documents: DataFrame, questions: DataFrame, k: Column) -> DataFrame:
    """``query_id, rank, id, score, lexical, vector``: the documents that fit each question's words and vector best.

    Each question's own filters apply. How rare a word is and how long documents are on
    average is taken from all documents. A missing vector counts as 0, on either side.
    """
    documents = documents.select("id", "embedding", *FILTER_FIELDS, words_of(F.col("text")).alias("words"), F.lit(0).alias("cell"))
    rows, average = documents.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    asked = filter_tests(questions).select(F.col("query_id").cast("bigint"), "embedding", k.cast("int").alias("k"),
                                           *[f"f_{f}" for f in FILTER_FIELDS], words_of(F.col("query")).alias("words"))
    terms = asked.select("query_id", F.explode(F.array_distinct("words")).alias("word"))
    holders = documents.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (F.lit(rows) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = terms.join(holders, "word").groupBy("query_id").agg(F.collect_list(F.struct("word", weight.alias("weight"))).alias("terms"))
    nothing = F.array().cast("array<struct<word:string,weight:double>>")
    asked = (asked.drop("words").join(weighted, "query_id", "left")
             .withColumns({"terms": F.coalesce("terms", nothing), "cell": F.lit(0)}))
    average = average or 1.0
    best = join_blocks(documents, asked, partial(_best_words, average=average), "query_id bigint, best double").groupBy("query_id").agg(
        F.max("best").alias("best"))
    hits = join_blocks(documents, asked.join(best, "query_id"), partial(_best_hits, average=average), HITS)
    order = Window.partitionBy("query_id").orderBy(F.floor(F.col("score") / TIE + 0.5).desc(), "id")
    return (hits.withColumn("rank", F.row_number().over(order)).where("rank <= k")
            .select("query_id", "rank", "id", "score", "lexical", "vector"))
