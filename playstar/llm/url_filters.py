"""Judge web captures by dated block lists, as the lists stood when each page was fetched.

List entries come as dated additions and removals. They become validity
intervals, and an as-of join finds, for every capture, the entries for its host,
its parent domains and its path that were active at fetch time. All steps are
DataFrame functions; a busy host's captures are joined in as many tasks as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_to) from (list_name, pattern, action, effective_at).

    An ``add`` holds until the pattern's next entry in the same list, or for good
    (null ``valid_to``). Of entries with one date the removal counts. Entries
    without a pattern or date are ignored; patterns are compared in lower case.
    """
    usable = entries.where("pattern is not null and effective_at is not null and action in ('add', 'remove')").select(
        "list_name", F.lower(F.trim("pattern")).alias("pattern"), "action", F.col("effective_at").alias("valid_from"))
    dated = usable.groupBy("list_name", "pattern", "valid_from").agg(F.max("action").alias("action"))
    following = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    return (dated.withColumn("valid_to", F.lead("valid_from").over(following)).where("action = 'add'")
            .drop("action").select("list_name", "pattern", "valid_from", "valid_to"))


def url_patterns(url) -> F.Column:
    """All patterns that cover a URL: its host and parent domains, and the host with each leading part of the path."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)", 1)
    labels, parts = F.split(host, r"\."), F.filter(F.split(F.lower(path), "/"), lambda part: part != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1))),
        lambda i: F.concat_ws("/", host, F.slice(parts, 1, i)))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``matched_lists`` (sorted names) and ``blocked``.

    ``captures`` has the columns url and fetched_at. Those without a host or a
    fetch time match nothing. Repeated captures are judged once and all returned.
    """
    captures = captures.drop("matched_lists", "blocked")
    distinct = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    intervals = validity_intervals(entries)
    matched = (distinct.select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
               .join(intervals, "pattern")
               .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
               .groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("matched_lists")))
    return (captures.join(matched, ["url", "fetched_at"], "left")
            .select(*captures.columns, F.coalesce("matched_lists", F.array().cast("array<string>")).alias("matched_lists"),
                    F.col("matched_lists").isNotNull().alias("blocked")))
