import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pulsegrid.operators import answer as A
from pulsegrid.operators import embed as E


def docs_frame(spark, vecs, types=None, services=None):
    rows = [(f"d{i:03d}", [float(x) for x in v], (types or ["anomaly"] * len(vecs))[i], "prod",
             (services or ["svc"] * len(vecs))[i], "r1") for i, v in enumerate(vecs)]
    return spark.createDataFrame(rows, "id string, embedding array<float>, type string, environment string, "
                                       "service string, region string")


def questions_frame(spark, vecs, **filters):
    rows = [(i, f"q{i}", [float(x) for x in v], filters.get("type"), filters.get("environment"),
             filters.get("service"), filters.get("region"), filters.get("top_k")) for i, v in enumerate(vecs)]
    return spark.createDataFrame(rows, "query_id long, query string, embedding array<float>, type string, "
                                       "environment string, service string, region string, top_k int")


def brute_force(docs, qs, k):
    out = {}
    for qi, q in enumerate(qs):
        d = ((docs.astype(np.float64) - q.astype(np.float64)) ** 2).sum(axis=1)
        order = sorted(range(len(docs)), key=lambda i: (d[i], f"d{i:03d}"))
        out[qi] = [f"d{i:03d}" for i in order[:k]]
    return out


def test_answer_routes(spark):
    qs = spark.createDataFrame([(1,), (2,)], "query_id long")
    ctx = spark.createDataFrame([(1, 2, "c")], "query_id long, hits int, context string")
    off = {r["query_id"]: (r["status"], r["answer"]) for r in A.answer_routes(qs, ctx, False, True).collect()}
    assert off == {1: ("off", None), 2: ("off", None)}
    nc = {r["query_id"]: r["status"] for r in A.answer_routes(qs, ctx, True, False).collect()}
    assert nc == {1: "not_configured", 2: "not_configured"}
    on = {r["query_id"]: r["status"] for r in A.answer_routes(qs, ctx, True, True).collect()}
    assert on == {1: "generated", 2: "no_documents"}


def test_hashing_encoder_is_deterministic_unit_length(spark):
    enc = E.HashingEncoder()
    a = enc.encode(["checkout latency spike", "checkout latency spike", "", "   "])
    assert a.shape == (4, 384)
    assert np.allclose(np.linalg.norm(a, axis=1), 1.0, atol=1e-5)
    assert np.array_equal(a[0], a[1]) and np.array_equal(a[2], a[3])
    df = spark.createDataFrame([("x", "checkout latency spike")], "id string, text string")
    vec = E.embed_documents(df).collect()[0]["embedding"]
    assert np.allclose(np.array(vec, dtype=np.float32), a[0])


def test_encoder_width_is_checked(spark):
    df = spark.createDataFrame([("x", "t")], "id string, text string")
    with pytest.raises(ValueError):
        E.embed_documents(df, E.HashingEncoder(width=128))


def test_normalize_keeps_zero_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<float>")
    got = [r["v"] for r in E.normalize(df, "v").collect()]
    assert np.allclose(got[0], [0.6, 0.8]) and got[1] == [0.0, 0.0]
