"""Does search find the documents that a question names?

Questions name services, metrics and dates in their text. Every stretch of a question
that could be a name is joined with the known names, so no question is compared with
every name. Documents are counted once for each combination of fields that some question
tests, and each question looks its counts up there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.search import filter_tests

NAMED = ["service", "metric_name", "date"]
TESTED = ["service", "metric_name", "date", "type", "environment", "region"]
_INSIDE = "[A-Za-z0-9_-]"


def _stretches(text: Column, longest: int) -> Column:
    """All parts of a text up to a length that have no letter, digit, hyphen or underscore next to them."""
    ahead = F.regexp_extract_all(text, F.lit(f"(?s)(?<!{_INSIDE})(?=(.{{1,{longest + 1}}}))"), F.lit(1))

    def beginnings(part: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.least(F.length(part), F.lit(longest))),
                        lambda n: (n == F.length(part)) | ~F.substring(part, n + 1, 1).rlike(_INSIDE))
        return F.transform(ends, lambda n: F.substring(part, F.lit(1), n))

    return F.array_distinct(F.flatten(F.transform(ahead, beginnings)))


def named_values(documents: DataFrame, questions: DataFrame) -> DataFrame:
    """``query_id, service, metric_name, date``: the distinct values each question names, as arrays.

    Services and metrics are those of the documents; a date may be any. Questions that name
    nothing are left out.
    """
    known = documents.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in NAMED[:2]])))
    known = known.where(F.col("value").rlike(r"\S")).distinct()
    longest = max(10, known.agg(F.max(F.length("value"))).first()[0] or 0)
    parts = questions.select("query_id", F.explode(_stretches(F.col("query"), longest)).alias("value"))
    dates = parts.where(F.col("value").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.col("value").try_cast("date").isNotNull())
    found = parts.join(known, "value").select("query_id", "field", "value").unionByName(dates.select("query_id", F.lit("date").alias("field"), "value"))
    return found.groupBy("query_id").agg(*[F.collect_set(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in NAMED])


def _counts(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """Add to each row of tests the number of documents with its values; NULL tests nothing."""
    pattern = sum((F.when(F.col(f).isNull(), 1 << i).otherwise(0) for i, f in enumerate(reversed(TESTED))), F.lit(0)).cast("bigint")
    tests = tests.withColumn("pattern", pattern)
    # At most one entry per combination of six fields.
    used = [r["pattern"] for r in tests.select("pattern").distinct().collect()]
    sets = [[f for i, f in enumerate(reversed(TESTED)) if not p >> i & 1] for p in used]
    if not sets:
        return tests.withColumn("n", F.lit(0).cast("bigint"))
    held = documents.withColumn("date", F.col("date").cast("string")).groupingSets(sets, *TESTED).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id(*TESTED).alias("pattern"))
    same = [tests["pattern"] == held["pattern"], *[tests[f].eqNullSafe(held[f]) for f in TESTED]]
    return tests.join(held, same, "left").select(tests["query_id"], tests["kind"], F.coalesce(held["n"], F.lit(0)).alias("n"))


def retrieval_quality(documents: DataFrame, questions: DataFrame, hits: DataFrame, k: Column) -> DataFrame:
    """For each question that names something: how many fitting documents exist, pass its filters and were found.

    ``hits`` has ``query_id, rank, id``. A document fits when it has one of the named values
    in each field of which the question names any. ``recall`` is the share of the fitting
    documents that ``k`` results could have held.
    """
    named = named_values(documents, questions)
    asked = named.join(filter_tests(questions).select("query_id", k.alias("k"), *[f"f_{f}" for f in ("type", "environment", "service", "region")]), "query_id")
    nothing = F.array(F.lit(None).cast("string"))
    any_of = {f: F.when(F.size(f) == 0, nothing).otherwise(F.col(f)) for f in NAMED}
    filtered = F.when(F.col("f_service").isNull(), any_of["service"]).when(F.size("service") == 0, F.array("f_service")).otherwise(
        F.filter("service", lambda s: s == F.col("f_service")))
    no_test = F.lit(None).cast("string")
    tests = []
    for kind, services, others in (("relevant", any_of["service"], dict.fromkeys(TESTED[3:], no_test)),
                                   ("reachable", filtered, {f: F.col(f"f_{f}") for f in TESTED[3:]})):
        rows = asked.select("query_id", F.lit(kind).alias("kind"), services.alias("services"), any_of["metric_name"].alias("metrics"),
                            any_of["date"].alias("dates"), *[c.alias(f) for f, c in others.items()])
        for array, field in zip(("services", "metrics", "dates"), NAMED):
            rows = rows.withColumn(field, F.explode(array)).drop(array)
        tests.append(rows)
    counts = _counts(documents, tests[0].unionByName(tests[1])).groupBy("query_id").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(kind) for kind in ("relevant", "reachable")])

    wanted = named.select("query_id", *[F.col(f).alias(f"named_{f}") for f in NAMED])
    fits = F.lit(True)
    for f in NAMED:
        fits = fits & ((F.size(f"named_{f}") == 0) | F.array_contains(f"named_{f}", F.col(f).cast("string")))
    found = (hits.select("query_id", "rank", "id").join(documents.select("id", *NAMED), "id").join(wanted, "query_id").where(fits)
             .groupBy("query_id").agg(F.count_distinct("rank").alias("found"), F.min("rank").alias("first_rank")))
    possible = F.least(F.col("k"), F.col("reachable"))
    return (asked.select("query_id", "k").join(counts, "query_id").join(found, "query_id", "left")
            .select("query_id", "k", "relevant", "reachable", F.coalesce("found", F.lit(0)).cast("bigint").alias("found"), "first_rank",
                    F.when(possible > 0, F.coalesce("found", F.lit(0)) / possible).alias("recall")))
