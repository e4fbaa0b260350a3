"""Resolving not-modified revisits in web archives to the responses they stand for.

A crawler that asks for a page again may be told that it has not changed. The
archive then keeps a revisit record without a body. Each revisit is matched
with the latest earlier full response to the same canonical URL. Their
validators must agree: the entity tags if both have one, else the dates of last
change. The response's headers are then updated with those that a not-modified
answer may change.

Only keys, times and validators are sorted, in ordered pieces, so a URL that
holds a large share of all records is spread over many tasks. Bodies are joined
at the end to the revisits that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachledger.operators.pieces import carried_forward

# Headers of a not-modified answer that replace those of the stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, user, default port, fragment and tracking parameters, host in lower case, parameters sorted.

    Text that is not an absolute URL stays as it is, without outer blanks.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 1)), r"\.?(?::(?:80|443)?)?$", "")
    path = F.regexp_extract(url, _URL, 2)
    query = F.filter(F.split(F.regexp_extract(url, _URL, 3), "&"), lambda p: (p != "") & ~p.rlike("^utm_"))
    mark = F.when(F.size(query) > 0, "?").otherwise("")
    full = F.concat(host, F.when(path == "", "/").otherwise(path), mark, F.array_join(F.array_sort(query), "&"))
    return F.when(url.rlike(_URL), full).otherwise(F.trim(url))


def validators_agree(asked: Column, stored: Column) -> Column:
    """Whether two validators, structs of ``etag`` and ``changed``, name the same version; never without one to compare."""
    tags = F.regexp_replace(asked["etag"], "^W/", "") == F.regexp_replace(stored["etag"], "^W/", "")
    return F.coalesce(tags, asked["changed"] == stored["changed"], F.lit(False))


def earlier_responses(captures: DataFrame) -> DataFrame:
    """(record_id, response_id, outcome) for every revisit in ``captures``.

    ``outcome`` is ``resolved``; ``changed`` when the latest earlier response
    has other validators; or ``missing`` when there is no earlier response or
    no URL. Records of one time count in the order of their ids; a record
    without a time comes before all others. ``response_id`` is NULL unless resolved.
    """
    narrow = captures.select(
        "record_id",
        "captured_at",
        canonical_url(F.col("url")).alias("_url"),
        (F.col("status") == 304).alias("_revisit"),
        (F.col("status") == 200).alias("_full"),
        F.struct(F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("changed")).alias("_version"),
    ).where("_revisit OR _full")
    rows = narrow.withColumn("_found", F.when(F.col("_full"), F.struct("record_id", "_version")))
    found = carried_forward(rows, ["_url"], ["captured_at", "record_id"], "_found", "captures")
    matched = found.where("_revisit").withColumn("_found", F.when(F.col("_url").isNotNull(), F.col("_found")))
    outcome = (
        F.when(F.col("_found").isNull(), "missing")
        .when(validators_agree(F.col("_version"), F.col("_found._version")), "resolved")
        .otherwise("changed")
    )
    return matched.select("record_id", outcome.alias("outcome"), F.when(outcome == "resolved", F.col("_found.record_id")).alias("response_id"))


def merged_headers(stored: Column, update: Column) -> Column:
    """The headers of a stored response with the permitted ones of a not-modified answer in their place."""
    permitted = F.map_filter(update, lambda name, _: name.isin(UPDATED_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(permitted), name))
    return F.coalesce(F.map_concat(kept, permitted), stored, permitted)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """(record_id, outcome, response_id, headers, body) for each revisit in ``captures``.

    ``captures`` has one row for each archived record: record_id, url,
    captured_at, status (200 for a full response, 304 for a revisit; others
    take no part), headers (a map with names in lower case) and body. Record
    ids are unique. A revisit without a response keeps its own headers and has
    no body.
    """
    updates = captures.where(F.col("status") == 304).select("record_id", F.col("headers").alias("_update"))
    matched = earlier_responses(captures).join(updates, "record_id")
    stored = captures.where(F.col("status") == 200).select(F.col("record_id").alias("response_id"), F.col("headers").alias("_stored"), "body")
    return matched.join(stored, "response_id", "left").select(
        "record_id", "outcome", "response_id", merged_headers(F.col("_stored"), F.col("_update")).alias("headers"), "body"
    )
