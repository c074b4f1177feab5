"""Not-modified revisits in web archives (WARC) resolved to full responses.

A crawler that finds a page unchanged stores a *revisit* record without a body.
Each revisit is matched with the latest earlier full response of the same
canonical URL; if their validators (entity tag, else modification date) agree,
the revisit gets that response's headers, updated by those headers that a
not-modified answer may change, and a reference to its body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.tables import stored
from learnlog.llm.url_filter import host_and_path

RESPONSE, REVISIT = "response", "revisit"
# Headers of a not-modified answer that replace those of the stored response.
UPDATES = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "set-cookie", "vary", "via", "warning")
# Query parameters that name a campaign, not a page.
TRACKING = r"(?i)\A(utm_[^=]*|fbclid|gclid)(=.*)?\z"
# One URL's captures within such a span of seconds are sorted in one task.
SPAN = 3600


def canonical_url(url: Column) -> Column:
    """Host in small letters without default port, path (``/`` if empty) and sorted query without tracking.

    Scheme, user and fragment are left out. Null without ``://``.
    """
    host, path = host_and_path(url)
    host = F.regexp_replace(F.regexp_replace(host, r"\A.*@", ""), r":(80|443)?\z", "")
    query = F.split(F.regexp_extract(url, r"(?s)\A[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.sort_array(F.filter(query, lambda q: (q != "") & ~q.rlike(TRACKING))), "&")
    return F.when(url.contains("://"), F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def lower_names(headers: Column) -> Column:
    """A header map with names in small letters; of names that differ only in case the last counts."""
    names = F.transform(F.map_keys(headers), lambda k: F.lower(k))
    pairs = F.arrays_zip(names.alias("name"), F.map_values(headers).alias("value"), F.sequence(F.lit(1), F.size(headers)).alias("at"))
    last = F.filter(pairs, lambda p: p["at"] == F.size(names) - F.array_position(F.reverse(names), p["name"]) + 1)
    return F.when(F.size(headers) > 0, F.map_from_arrays(F.transform(last, lambda p: p["name"]), F.transform(last, lambda p: p["value"]))
                  ).otherwise(F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``record_id, canonical, kind, status, refers_to, headers`` for every record.

    ``records`` has ``record_id, url, captured, kind, headers``. A full response
    is ``full`` and refers to itself. A revisit is ``resolved``, ``changed`` (the
    validators differ or it has none), or ``orphan`` (no earlier response, no
    URL or no date); only resolved ones refer to a response, others keep their
    own headers. Captures at the same time are ordered by id. Records of
    another or no kind are ``ignored``. Repeated rows give a row each; records
    that differ under one id share the latest response found for any of them.
    """
    rows = stored(records.select("record_id", canonical_url(F.col("url")).alias("canonical"), F.col("captured").cast("timestamp_ntz"), "kind",
                                 lower_names(F.col("headers")).alias("headers")), "captures")
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("captured"))
    order = F.struct("captured", "record_id")
    known = (rows.where(F.col("kind").isin(RESPONSE, REVISIT) & F.col("canonical").isNotNull() & F.col("captured").isNotNull())
             .select("record_id", "canonical", "captured", F.floor(second / SPAN).alias("span"), F.when(F.col("kind") == RESPONSE, order).alias("full")))
    spans = known.groupBy("canonical", "span").agg(F.max("full").alias("latest"))
    earlier = Window.partitionBy("canonical").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("canonical", "span", F.max("latest").over(earlier).alias("before"))
    within = Window.partitionBy("canonical", "span").orderBy("captured", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    matched = (known.withColumn("near", F.last("full", ignorenulls=True).over(within)).where("full is null")
               .join(spans, ["canonical", "span"], "left")
               .select("record_id", F.coalesce("near", "before").alias("latest")).where("latest is not null")
               .groupBy("record_id").agg(F.max("latest")["record_id"].alias("source")))
    full = rows.where(F.col("kind") == RESPONSE).groupBy(F.col("record_id").alias("source")).agg(F.max_by("headers", "captured").alias("stored"))
    found = rows.join(stored(matched.join(full, "source"), "matched-revisits"), "record_id", "left")
    tag = lambda h: F.regexp_replace(F.get(F.array(h["etag"]), F.lit(0)), r"\A[Ww]/", "")
    same = F.when(tag(F.col("headers")).isNotNull(), tag(F.col("headers")) == tag(F.col("stored"))).otherwise(
        F.col("headers")["last-modified"] == F.col("stored")["last-modified"])
    status = (F.when(F.col("kind") == RESPONSE, "full").when(~F.coalesce(F.col("kind") == REVISIT, F.lit(False)), "ignored")
              .when(F.col("source").isNull(), "orphan").when(F.coalesce(same, F.lit(False)), "resolved").otherwise("changed"))
    update = F.map_filter("headers", lambda k, v: k.isin(*UPDATES))
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(update), k)), update)
    return found.withColumn("status", status).select(
        "record_id", "canonical", "kind", "status",
        F.when(F.col("status") == "full", F.col("record_id")).when(F.col("status") == "resolved", F.col("source")).alias("refers_to"),
        F.when(F.col("status") == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
