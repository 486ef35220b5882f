"""URL filters against dated lists, as they stood when a page was fetched.

List entries come as dated events: a pattern is listed (to block or to allow)
or delisted.  Each event holds until the next one of its pattern, which gives
validity intervals without overlap.  A capture is joined to the interval of
its own time for each pattern that its URL falls under: the host, its parent
domains, and the path's leading folders.  The longest pattern decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.hot_keys import SLICE, split_keys


def validity(events: DataFrame) -> DataFrame:
    """Intervals (``pattern, action, since, until``) from events (``pattern,
    action, at``), whose action is ``block``, ``allow`` or ``delist``.

    Events without a pattern, action or time are left out.  Of events of one
    pattern at one time, the last in order of action (``delist``) holds.
    """
    known = events.select(F.lower("pattern").alias("pattern"), "action", F.col("at").alias("since")).where(
        "pattern is not null and action is not null and since is not null")
    single = known.groupBy("pattern", "since").agg(F.max("action").alias("action"))
    until = F.expr("lead(since) over (partition by pattern order by since)")
    return single.withColumn("until", until).where("action <> 'delist'")


def url_patterns(url: Column) -> Column:
    """Every pattern that covers ``url``: ``b.example.com``, ``example.com``,
    ``com``, ``b.example.com/a``, ``b.example.com/a/b`` ..."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#]*@)?([^/:?#]+)", 1))
    path = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://[^/?#]*([^?#]*)", 1))
    labels, folders = F.split(host, r"\."), F.array_remove(F.split(path, "/"), "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    below = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(folders, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, below)))


def judge_captures(captures: DataFrame, events: DataFrame, page: str = "page_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """For each capture its three columns, ``blocked``, and the ``pattern``
    and ``since`` of the entry that decided (null: none was in force).

    A capture without a URL, host or time matches nothing and is not blocked.
    Repeated captures give one row.  Other columns are not read.
    """
    seen = captures.select(F.col(page).alias("page"), F.col(url).alias("url"), F.col(fetched).alias("fetched"))
    keys = seen.withColumn("pattern", F.explode_outer(url_patterns(F.col("url"))))
    keys, entries = split_keys(keys, validity(events), "pattern")  # such as the domain "com"
    active = keys.join(entries, (keys["pattern"] == entries["pattern"]) & (keys[SLICE] == entries[SLICE]) & (entries["since"] <= keys["fetched"])
                       & (entries["until"].isNull() | (keys["fetched"] < entries["until"])), "left")
    rule = F.when(entries["pattern"].isNotNull(), F.struct(F.length(entries["pattern"]).alias("size"), entries["pattern"], "action", "since"))
    judged = active.select("page", "url", "fetched", rule.alias("rule")).groupBy("page", "url", "fetched").agg(F.max("rule").alias("rule"))
    return judged.select(F.col("page").alias(page), F.col("url").alias(url), F.col("fetched").alias(fetched),
                         F.coalesce(F.col("rule.action") == "block", F.lit(False)).alias("blocked"), "rule.pattern", "rule.since")
