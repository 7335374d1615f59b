"""Filter captured pages by URL lists as they stood when each page was fetched.

List files are dated: an entry blocks or releases a host, with its subdomains, or a path
below a host, from its date on. The entries become validity intervals, and every capture
is judged by those active at its fetch time, so old captures are not judged by today's
lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def url_host(url: Column) -> Column:
    """The lower-case host of a URL without user, port and closing dot; empty if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.regexp_replace(F.lower(host), r"\.+$", "")


def url_patterns(url: Column) -> Column:
    """Everything a list entry may name to match a URL.

    These are the host and each of its parent domains, and the host followed by each
    leading part of the path, without query and fragment.
    """
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1), "/"),
                     lambda part: part != "")
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1))),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, i), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the periods in which a pattern was listed.

    ``entries`` needs ``list_name, pattern, listed_on`` (date) and ``blocked`` (false
    releases the pattern). Rows with a null in one of them are ignored. Of several entries
    for one list, pattern and day, a blocking one wins. Patterns are compared in lower
    case up to the first slash. Returns ``pattern, periods``: an array of ``list_name,
    valid_from, valid_to`` (exclusive; null while it lasts), at most one per list and day.
    """
    slash = F.instr("pattern", "/")
    pattern = F.when(slash > 0, F.concat(F.lower(F.expr("left(pattern, instr(pattern, '/') - 1)")),
                                         F.expr("substr(pattern, instr(pattern, '/'))"))).otherwise(F.lower("pattern"))
    daily = (entries.select("list_name", pattern.alias("pattern"), F.col("listed_on").cast("date"), "blocked")
             .dropna().groupBy("list_name", "pattern", "listed_on").agg(F.max("blocked").alias("blocked")))
    order = Window.partitionBy("list_name", "pattern").orderBy("listed_on")
    return (daily.withColumn("valid_to", F.lead("listed_on").over(order)).where("blocked")
            .groupBy("pattern").agg(F.sort_array(F.collect_list(
                F.struct("list_name", F.col("listed_on").alias("valid_from"), "valid_to"))).alias("periods")))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which lists blocked each capture when it was fetched.

    ``captures`` needs ``page_id, url, fetched_at``. Returns one row per capture with these
    columns, ``lists`` (sorted names of the lists in force that name its URL) and ``kept``
    (no such list). A capture without a readable host or fetch time matches no entry.

    Captures are reduced to distinct URLs and days before they meet the lists, and every
    pattern has one row of intervals, so a busy host or an often changed entry multiplies
    nothing.
    """
    captures = captures.select("page_id", "url", "fetched_at").withColumn("day", F.col("fetched_at").cast("date"))
    visits = captures.select("url", "day").dropna().distinct()
    active = F.filter("periods", lambda p: (p["valid_from"] <= F.col("day"))
                      & (p["valid_to"].isNull() | (F.col("day") < p["valid_to"])))
    blocked = (visits.select("url", "day", F.explode(url_patterns(F.col("url"))).alias("pattern"))
               .join(validity_intervals(entries), "pattern")
               .select("url", "day", F.explode(F.transform(active, lambda p: p["list_name"])).alias("list_name"))
               .groupBy("url", "day").agg(F.sort_array(F.collect_set("list_name")).alias("lists")))
    return (captures.join(blocked, ["url", "day"], "left")
            .select("page_id", "url", "fetched_at",
                    F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
                    F.col("lists").isNull().alias("kept")))
