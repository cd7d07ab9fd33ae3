"""Resolution of web archive records that only say "not modified".

A crawler that gets status 304 writes a *revisit* record without content.  Each one is
resolved to the latest earlier full response of the same address: their validators (entity tag,
else modification time, else payload digest) must agree, and the headers that a 304 response may
update replace the stored ones.

The as-of search sorts no address as a whole.  Captures are searched within slices of time;
the last response of each slice is then handed on to the slices after it.  Only ids, times and
validators take part; headers and payloads are joined to the answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600
# Headers that a 304 response replaces in the stored response (RFC 9110, 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One form for addresses that name the same page.

    Drops the scheme, ``www.``, default ports, the fragment, campaign parameters and a final
    slash; the host becomes lower case and parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)https?://(?:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(
        F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
        lambda p: (p != "") & ~p.rlike("^(?:utm_[a-z]+|gclid|fbclid)="))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Give every revisit record its content.

    ``captures`` has ``record_id``, ``record_type`` (``response`` or ``revisit``), ``url``,
    ``captured_at`` (timestamp), ``http_status``, ``headers`` (array of ``name``, ``value``),
    ``payload_digest`` and ``payload``; other columns are ignored.  Full responses are those of
    status 200.  Returns one row per revisit record: ``record_id``, ``url``, ``captured_at``,
    ``resolution``, ``response_id``, ``response_at``, ``headers`` and ``payload``.

    ``resolution`` is ``resolved``; ``changed`` if a validator differs; ``unverified`` if the two
    records share no validator; or ``missing`` if there is no earlier response, the address or
    the time is null.  Only resolved records have headers and a payload.  Of responses at the
    same time the one with the greatest id counts; a response at the time of the revisit is not
    earlier.  A response stored twice is read once, a revisit stored twice is returned twice.
    """
    seconds = F.unix_micros(F.col("captured_at").cast("timestamp"))
    tag = F.regexp_replace(_header(F.col("headers"), "etag"), "^W/", "")
    narrow = captures.where("record_type in ('response', 'revisit')").select(
        "record_id", "url", "captured_at", "headers", (F.col("record_type") == "revisit").alias("revisit"),
        canonical_url(F.col("url")).alias("address"), seconds.alias("at"),
        F.floor(seconds / (slice_seconds * 1_000_000)).alias("slice"),
        F.struct(tag.alias("etag"), _header(F.col("headers"), "last-modified").alias("modified"),
                 F.col("payload_digest").alias("digest")).alias("validators"),
        (F.col("http_status") == 200).alias("full"))
    response = F.when(~F.col("revisit") & F.col("full") & F.col("record_id").isNotNull(), F.struct(
        "at", "record_id", "captured_at", "validators"))
    # Headers are needed of revisits only.
    searched = (narrow.where("address is not null and at is not null and (revisit or full)")
                .withColumn("headers", F.when(F.col("revisit"), F.col("headers")))
                .withColumn("response", response))
    earlier = Window.partitionBy("address", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (searched.groupBy("address", "slice").agg(F.max("response").alias("last"))
               .select("address", "slice", F.max("last").over(before).alias("carried")))
    found = (searched.withColumn("near", F.max("response").over(earlier)).where("revisit")
             .join(carried, ["address", "slice"]).withColumn("match", F.coalesce("near", "carried"))
             .unionByName(narrow.where("revisit and (address is null or at is null)"), allowMissingColumns=True))

    old, new = F.col("match")["validators"], F.col("validators")
    same = F.coalesce(*[old[v] == new[v] for v in ("etag", "modified", "digest")])
    judged = found.select(
        "record_id", "url", "captured_at", F.col("headers").alias("update"),
        F.when(F.col("match").isNull(), "missing").when(same.isNull(), "unverified")
        .when(same, "resolved").otherwise("changed").alias("resolution"),
        F.col("match")["record_id"].alias("response_id"), F.col("match")["captured_at"].alias("response_at"))
    stored = (captures.where("record_type = 'response' and http_status = 200 and record_id is not null")
              .select(F.col("record_id").alias("wanted"), F.col("headers").alias("stored"), "payload")
              .dropDuplicates(["wanted"]))
    joined = judged.join(stored, (F.col("wanted") == F.col("response_id")) & (F.col("resolution") == "resolved"), "left")
    renewed = F.filter("update", lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(renewed, lambda h: F.lower(h["name"]))
    kept = F.filter("stored", lambda h: ~F.array_contains(F.coalesce(names, F.array().cast("array<string>")), F.lower(h["name"])))
    merged = F.concat(kept, F.coalesce(renewed, F.array().cast(captures.schema["headers"].dataType)))
    return joined.select(
        "record_id", "url", "captured_at", "resolution", "response_id", "response_at",
        F.when(F.col("resolution") == "resolved", merged).alias("headers"), "payload")
