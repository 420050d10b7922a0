"""Resolution of web-archive revisit records that a server answered with "not modified".

Such a record has no body. It stands for the latest earlier full response of the
same page, found by an as-of join on the canonical URL, if the validators agree.
The resolved record has that response's body and its headers, updated by those
headers of the revisit that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection; a 304 answer never replaces them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
                 "transfer-encoding", "upgrade"]
BLOCK_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """A key that is equal for spellings of one address.

    Scheme, a leading ``www.``, letter case of the host, user names, default
    ports, the fragment, a final slash and the order of the query's parts don't
    count. Null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)(?:https?:)?//", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), "^www[0-9]*[.]|[.]?(?::(?:80|443)?)?$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(bare, "[?](.*)$", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: part != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last one counts."""
    names = F.transform(F.map_keys(headers), lambda n: F.lower(n))
    values = F.map_values(headers)
    last = F.filter(F.transform(names, lambda n, i: F.struct(n.alias("key"), values[i].alias("value"),
                                                             i.alias("at"))),
                    lambda e: ~F.exists(F.slice(names, e["at"] + 2, F.size(names)), lambda n: n == e["key"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))


def same_validators(revisit: Column, response: Column) -> Column:
    """Whether the entity tags agree or, without one in the revisit, the modification dates.

    A revisit without either accepts the latest response.
    """
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    agreed = F.when(revisit["etag"].isNotNull(), tag(revisit).eqNullSafe(tag(response))).when(
        revisit["last-modified"].isNotNull(),
        revisit["last-modified"].eqNullSafe(response["last-modified"]))
    return agreed.otherwise(F.lit(True))


def latest_responses(records: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """For each revisit (record_id), the strictly earlier full response of its page (response_id).

    A page with very many captures is cut into blocks of time. The latest
    response is looked for within the block, and else in the summary of the
    blocks before, which has one row for each.
    """
    moment = F.unix_micros(F.col("captured_at").cast("timestamp"))
    slim = records.where("page is not null and captured_at is not null").select(
        "page", "record_id", "kind", moment.alias("at"),
        F.floor(moment / (block_seconds * 1_000_000)).alias("block"))
    full = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    within = Window.partitionBy("page", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = slim.withColumn("near", F.max(full).over(within)).where("kind = 'revisit'")
    before = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    far = (slim.groupBy("page", "block").agg(F.max(full).alias("last"))
           .select("page", "block", F.max("last").over(before).alias("far")))
    return near.join(far, ["page", "block"]).select(
        "record_id", F.coalesce("near", "far")["record_id"].alias("response_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the headers and the body of the response that it stands for.

    ``records`` has the columns record_id (unique), url, captured_at, kind
    ("response" or "revisit"), headers (a map) and body; others are ignored.
    Returns one row per revisit: record_id, url, captured_at, outcome,
    response_id, headers and body. The outcome is ``resolved``, ``changed`` (the
    validators differ) or ``missing`` (no earlier response, or no URL or time);
    only resolved rows have headers and a body. Of responses at the same time,
    the one with the largest record_id counts. Records that repeat a record_id
    are taken once.
    """
    records = (records.select("record_id", "url", "captured_at", "kind", "headers", "body")
               .where("record_id is not null").withColumn("page", canonical_url(F.col("url"))))
    found = latest_responses(records.select("page", "record_id", "captured_at", "kind")
                             .dropDuplicates(["record_id"]))
    revisits = (records.where("kind = 'revisit'").drop("kind", "body", "page").dropDuplicates(["record_id"])
                .withColumn("own", lower_names(F.coalesce("headers", F.create_map().cast(
                    "map<string,string>")))).drop("headers").join(found, "record_id", "left"))
    responses = records.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"), "body",
        lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("stored")
    ).dropDuplicates(["response_id"])
    joined = revisits.join(responses, "response_id", "left")
    outcome = F.when(F.col("stored").isNull(), "missing").when(
        same_validators(F.col("own"), F.col("stored")), "resolved").otherwise("changed")
    fresh = F.map_filter("own", lambda name, _: ~name.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key("fresh", name)), "fresh")
    done = F.col("outcome") == "resolved"
    return (joined.withColumn("outcome", outcome).withColumn("fresh", fresh)
            .select("record_id", "url", "captured_at", "outcome", "response_id",
                    F.when(done, merged).alias("headers"), F.when(done, F.col("body")).alias("body")))
