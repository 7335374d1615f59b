"""Find personal data in texts: format rules, and boosted trees over wider candidates.

E-mail and IP addresses, card and phone numbers have strict rules. Two wide generators
also propose whatever looks like a number or a token; their spans may overlap each other
and those of the rules. Gradient-boosted trees, taught by the candidates that the strict
rules confirm or refute, score the rest by format and context, and a threshold calibrated
on held-out candidates decides which to add.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.staging import Staging
from pulsegrid.sources.tables import read_table

#: Loops are possessive and runs are entered at their start only, which changes no match
#: but keeps the cost of long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?:\G|(?<![0-9]))[0-9][0-9 ()./:-]{5,}[0-9]",
    "token": r"(?:\G|(?<![A-Za-z0-9_]))(?=[A-Za-z_]{0,30}[0-9])[A-Za-z0-9_]{16,}+",
}
RULES = ("email", "ip", "card", "phone")

#: Share of the held-out candidates above the threshold that the rules must confirm.
PRECISION = 0.98
FEATURES = ("length", "digits", "letters", "separators", "groups", "longest_run", "leading_plus", "at_sign",
            "after_mark", "after_letter", "before_letter")


def _found(text: Column, kind: str) -> Column:
    """The matches of one kind in order, each with the length and the end of the gap before it."""
    pattern = F.lit(PATTERNS[kind])
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), lambda g: F.struct(
        F.length(g).alias("gap"), F.substring(g, -3, 3).alias("before")))
    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(
        F.lit(kind).alias("kind"), m.alias("match"), g["gap"].alias("gap"), g["before"].alias("before")))
    hint = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike("[0-9]")
    return F.when(hint, pairs)


def _confirmed() -> Column:
    """Whether a match passes the strict rule of its kind."""
    match, kind = F.col("match"), F.col("kind")
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return (F.when(kind == "email", True)
            .when(kind == "ip", F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255")))
            .when(kind == "card", digits.between(13, 19) & F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", "")))
            .when(kind == "phone", digits.between(9, 15))
            .otherwise(False))


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every kind: ``row, kind, start, end, match, before, confirmed``.

    ``docs`` needs ``row`` (unique) and the arrays that ``scan`` makes.
    """
    spans = docs.select("row", F.explode(F.array(*(F.col(f"found_{k}") for k in PATTERNS))).alias("found"))
    spans = spans.select("row", F.posexplode("found").alias("place", "one")).select("row", "place", "one.*")
    # A row holds at most one run per kind, so the window is as long as a text has matches.
    earlier = (Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    end = F.sum(F.col("gap") + F.length("match")).over(earlier)
    return (spans.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
            .select("row", "kind", "start", "end", "match", "before", _confirmed().alias("confirmed")))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, row`` and the matches of each kind, from whole texts."""
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                       *(_found(F.col("text"), kind).alias(f"found_{kind}") for kind in PATTERNS))


def _measured(spans: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` of each candidate."""
    match, before = F.col("match"), F.col("before")
    count = lambda pattern: F.length(F.regexp_replace(match, pattern, "")).cast("double")
    runs = F.filter(F.split(match, "[^0-9]+"), lambda r: r != "")
    last = F.substring(F.rtrim(before), -1, 1)
    columns = {
        "length": F.length(match).cast("double"), "digits": count("[^0-9]"), "letters": count("[^A-Za-z]"),
        "separators": count("[0-9A-Za-z]"), "groups": F.size(runs).cast("double"),
        "longest_run": F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)).cast("double"),
        "leading_plus": (match.startswith("+") | before.endswith("+")).cast("double"),
        "at_sign": match.contains("@").cast("double"),
        "after_mark": last.isin(":", "=", "\"", "'", "#").cast("double"),
        "after_letter": before.rlike(r"\p{L}$").cast("double"),
        "before_letter": before.rlike(r"\p{L}\s$").cast("double"),
    }
    return spans.withColumns(columns)


def _assembled(measured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured).drop(*FEATURES)


def examples(known: DataFrame) -> DataFrame:
    """All candidates of the strict kinds as ``features, label, held_out, n``.

    Those with equal features count as one example of weight ``n``, which teaches the same.
    A quarter, chosen by a hash of text and place, is held out to calibrate the threshold.
    """
    label = F.col("confirmed").cast("double").alias("label")
    held_out = (F.pmod(F.xxhash64("match", "row", "start"), F.lit(4)) == 0).alias("held_out")
    counted = _measured(known).groupBy(*FEATURES, label, held_out).agg(F.count("*").cast("double").alias("n"))
    return _assembled(counted)


def train(spans: DataFrame, staging: Staging) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees and their threshold, or nothing when the rules confirm or refute too little.

    The strict kinds are the examples: confirmed ones against those their rule turns down.
    """
    known = spans.where(F.col("kind").isin(*RULES))
    total, confirmed = known.agg(F.count("*"), F.count_if("confirmed")).first()
    if min(confirmed, total - confirmed) < 20:
        return None
    known = staging.put(examples(known))
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="n").fit(known.where("not held_out"))
    scored = (model.transform(known.where("held_out"))
              .select(F.round(vector_to_array("probability")[1], 2).alias("score"), "label", "n")
              .groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect())
    threshold, good, n = None, 0.0, 0
    for r in scored:
        good, n = good + r["good"], n + r["n"]
        if good >= PRECISION * n:
            threshold = r["score"]
    return None if threshold is None else (model, threshold)


def find_personal_data(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Personal data in the whole ``text`` of documents.

    Returns the documents as ``doc_id, row`` (a null text has no spans, and repeated
    documents keep their own rows) and the spans as ``row, kind, start, end, score``:
    offsets in code points, ``end`` exclusive. Spans of the strict kinds have score 1;
    added ones are of kind ``number`` or ``token`` and never overlap those.
    """
    staging = Staging(docs.sparkSession, "personal-data")
    scanned = staging.put(scan(docs))
    spans = staging.put(candidates(scanned))
    strict = spans.where("confirmed").select("row", "kind", "start", "end", F.lit(1.0).alias("score"))
    learned = train(spans, staging)
    if learned is None:
        return scanned.select("doc_id", "row"), strict
    model, threshold = learned
    wide = model.transform(_assembled(_measured(spans.where(~F.col("kind").isin(*RULES))))).select(
        "row", "kind", "start", "end", vector_to_array("probability")[1].alias("score")).where(F.col("score") >= threshold)
    # The latest end among the rule's spans that begin earlier tells whether one reaches in.
    both = strict.withColumn("strict", F.lit(True)).unionByName(wide.withColumn("strict", F.lit(False)))
    before = Window.partitionBy("row").orderBy("start", F.desc("strict")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", F.desc("strict")).rowsBetween(1, Window.unboundedFollowing)
    reach = F.coalesce(F.max(F.when(F.col("strict"), F.col("end"))).over(before), F.lit(-1))
    following = F.coalesce(F.min(F.when(F.col("strict"), F.col("start"))).over(after), F.col("end"))
    free = both.withColumn("clear", (reach <= F.col("start")) & (following >= F.col("end")))
    return scanned.select("doc_id", "row"), free.where("strict or clear").drop("strict", "clear")


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of the documents table."""
    docs, spans = find_personal_data(read_table(spark, tables_dir, "documents"))
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    listed = F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind")))
    by_row = spans.groupBy("row").agg(listed.alias("spans"))
    text = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    spans = F.coalesce("spans", F.array().cast("array<struct<order:bigint,start:bigint,end:bigint,kind:string>>"))
    strict = F.filter("spans", lambda s: s["order"] <= len(RULES))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return (docs.join(by_row, "row", "left").withColumn("spans", spans)
            .select("doc_id", *map(number_of, RULES),
                    F.sha2(text(strict), 256).alias("base_sha256"), text(F.col("spans")).alias("spans")))
