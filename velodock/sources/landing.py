"""Landing: choose one verbatim body per feed and day, and report what cannot land.

A fetch is *good* when it returned HTTP 200 and its body is a JSON array with at least
one element.  For every (source, feed, run date) the landed body is the good fetch with
the greatest ``fetched_at`` (ties: greatest ``poll_id``).  Error pages, error objects,
``[]`` and truncated arrays are never landed.

Scale notes: bodies are parsed where they are read and dropped at once; the winner per
(feed, day) is chosen among narrow rows with a partial aggregate.  Only the winning bodies
are then fetched, by a join on the fetch id whose small side adaptive execution broadcasts,
so bodies are neither sorted nor shuffled to find them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodock.functions import date_label
from velodock.session import setting
from velodock.sources.polls import REGISTRY_SOURCE

GOOD = "good"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _json_values(text: Column, after: str) -> Column:
    """Length of the array made of ``text`` and further elements; null if it is no JSON."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(after + "]")))


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value, white space around it allowed.

    JSON functions stop reading after the first complete value, so trailing text is found by
    adding elements behind it: they only count if the text ends where its value does.  A second
    look tells texts that close the array around them; an array whose only bracket to close is its
    last character can't, which saves reading most bodies again.
    """
    closed_last = F.startswith(text, F.lit("[")) & (F.instr(text, "]") == F.length(text))
    return F.coalesce((_json_values(text, ",0") == 2) & (closed_last | (_json_values(text, ",0,0") == 3)), F.lit(False))


def _is_array(text: Column, empty: bool) -> Column:
    """Whether a JSON text is an array, and has no element if ``empty``; reads its first characters."""
    start = r"^[ \t\r\n]*\["
    return text.rlike(start + r"[ \t\r\n]*\]" if empty else start)


def poll_kind(http_status: Column | str = "http_status", body: Column | str = "body") -> Column:
    """Classify a fetch: ``good``, ``http_status``, ``empty_array``, ``not_array`` or
    ``unparsable``."""
    status = F.col(http_status) if isinstance(http_status, str) else http_status
    text = F.col(body) if isinstance(body, str) else body
    return (
        F.when(~status.eqNullSafe(200), F.lit("http_status"))
        .when(~is_json(text), F.lit("unparsable"))
        .when(F.startswith(text, F.lit("[{")), F.lit(GOOD))  # most bodies; patterns take longer
        .when(~_is_array(text, empty=False), F.lit("not_array"))
        .when(_is_array(text, empty=True), F.lit("empty_array"))
        .otherwise(F.lit(GOOD))
    )


def classify_polls(polls: DataFrame) -> DataFrame:
    """One row per distinct poll with its ``kind``; bodies are dropped after parsing.

    Copies of a poll are identical, so dropping them on the narrow projection is exact
    and moves no body through a shuffle.
    """
    return (
        polls.select("source", "poll_id", "feed_id", "run_date", "fetched_at", "landed_at",
                     "http_status", poll_kind().alias("kind"))
        .dropDuplicates(["source", "poll_id"])
    )


def wall_clock(ts) -> Column:
    """A timestamp without time zone from a ``datetime`` or ISO text.

    Fetch logs record UTC wall-clock times without a zone; going through text keeps the
    session time zone out of the comparison.
    """
    return F.lit(str(ts)).cast("timestamp_ntz")


def winning_polls(polls: DataFrame, cutoff=None) -> DataFrame:
    """The fetch to land per source, feed and day, without its body.

    Returns (source, feed_id, created_date, poll_id, fetched_at).  ``cutoff`` (a timestamp
    or ``None``) keeps only fetches with ``landed_at`` at or before it.  ``created_date`` is
    the fetch's ``run_date``, not the date of ``fetched_at``: late-evening fetches received
    after midnight belong to their run.
    """
    if cutoff is not None:
        polls = polls.where(F.col("landed_at") <= wall_clock(cutoff))
    return (
        polls.where(poll_kind() == GOOD)
        .groupBy("source", "feed_id", F.col("run_date").alias("created_date"))
        .agg(F.max(F.struct("fetched_at", "poll_id")).alias("w"))
        .select("source", "feed_id", "created_date", "w.poll_id", "w.fetched_at")
    )


def landed_bodies(polls: DataFrame, cutoff=None) -> DataFrame:
    """Bodies to land: one per (source, feed_id, created_date), see :func:`winning_polls`.

    Copies of a fetch are equal and count once.
    """
    bodies = polls.select("source", "poll_id", "body")
    return (winning_polls(polls, cutoff).join(bodies, ["source", "poll_id"])
            .dropDuplicates(["source", "poll_id"])
            .select("source", "feed_id", "created_date", "poll_id", "fetched_at", "body"))


def not_superseded(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming bodies that no later stored fetch of the same feed and day supersedes.

    The same rule as ``landed_bodies``, so folding fetches in any order or grouping
    gives the same landing as one pass over all of them.  A fetch that is stored already
    stays in.  No stored body is read.
    """
    key = ("source", "feed_id", "created_date")
    later = stored.select(*[F.col(c).alias(f"_{c}") for c in key],
                          F.struct("fetched_at", "poll_id").alias("_fetch"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return incoming.join(later, [*same, F.col("_fetch") > F.struct("fetched_at", "poll_id")], "left_anti")


def landing_folder_frame(landed: DataFrame) -> DataFrame:
    """Rows as stored in the landing folder: partitioned by day label and feed label."""
    feed = F.coalesce(F.col("feed_id").cast("string"), F.col("source"))
    return landed.select(
        date_label("created_date").alias("created_date"), feed.alias("feed"),
        "source", "feed_id", "poll_id", "fetched_at", "body")


def write_landing(landed: DataFrame, path: str) -> None:
    """Write landed bodies under ``created_date=<day>/feed=<feed_id|registry>``.

    Only the (day, feed) partitions present in ``landed`` are replaced, so landing a day
    again replaces that day's earlier copy and leaves every other day alone.
    """
    (landing_folder_frame(landed)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("created_date", "feed")
     .parquet(path))


def read_landing(spark, path: str, days=None, source: str | None = None) -> DataFrame:
    """Read the landing folder back as (source, feed_id, created_date, poll_id,
    fetched_at, body).

    ``days`` and ``source`` limit it to the bodies of some days, or to the registry's.  The
    folder holds one small partition per feed and day: only the partitions asked for are
    listed, in a single job with few tasks.
    """
    schema = ("source string, feed_id bigint, poll_id bigint, fetched_at timestamp_ntz, body string, "
              "created_date string, feed string")
    day = "*" if days is None else "{%s}" % ",".join(sorted({str(d) for d in days}))
    feed = REGISTRY_SOURCE if source == REGISTRY_SOURCE else "*"
    with setting(spark, _LISTING_TASKS, "64"):
        try:
            df = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/created_date={day}/feed={feed}")
        except AnalysisException:  # no such partition: an empty frame, or an error if the folder is missing too
            df = spark.read.schema(schema).parquet(path)
    df = df.select("source", "feed_id", F.to_date("created_date").alias("created_date"),
                   "poll_id", "fetched_at", "body")
    if days is not None:
        df = df.where(F.col("created_date").isin(*days))
    return df if source is None else df.where(F.col("source") == source)
