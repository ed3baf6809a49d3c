"""Point-in-time filtering of web captures against URL blocklists and allowlists.

A list is a change log of entries (list_name, pattern, action, effective_at, expires_at). A pattern
is a host, which also matches its subdomains, with an optional path prefix. Each pattern's log is
converted to disjoint validity intervals, and an as-of join finds the latest interval starting at
or before the capture time. The join sorts captures and intervals together into evenly sized
partitions, so neither a hot host nor a long history skews the work onto a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    trim,
    try_url_decode,
    when,
)

from riskloom.llm.columns import (
    bind,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from riskloom.operators.joins import join_skewed
from riskloom.operators.ordering import OrderedRows, descending
from riskloom.sources.workspace import materialize

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Times are epoch microseconds. These sentinels lie beyond any timestamp and mark open bounds.
_ALWAYS, _NEVER = -(2**62), 2**62
# Captures the host (group 1) and path (group 2), skipping any scheme, user info and port.
_URL = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*://|//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]]*\]|[^/?#:\s]*+)(?::\d*)?(/[^?#]*|(?=[?#]|\s*$))"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to disjoint validity intervals per list and pattern.

    Returns ``list_name``, the normalized ``pattern``, ``action``, ``valid_from`` and ``valid_to``
    (exclusive). A null bound is open-ended.

    An entry is valid until it expires or a later entry for the same list and pattern supersedes it;
    "remove" only closes the previous interval. Timestamp ties are broken by action (block, then
    allow, then remove), then by latest expiry. Entries are deduplicated, a null list name is
    treated as empty, and entries with an unparseable pattern or unknown action are ignored.
    """
    intervals = _build_intervals(entries)
    bounds = (
        _from_epoch_micros(col(name)).alias(name) for name in ("valid_from", "valid_to")
    )
    return intervals.select(
        "list_name", "pattern", _action_from_rank(col("rank")).alias("action"), *bounds
    )


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``verdict``, ``kept``, and the best match's ``list_name``, ``pattern`` and ``listed_at``.

    The verdict is "block" or "allow" according to the most specific entry active at capture time.
    Precedence goes to the longest host, then the longest path, then a block, then the list name
    that sorts last. The verdict is "unlisted" if nothing matches, and "invalid" if the URL is null
    or has no host. ``kept`` is false for blocked and invalid captures.

    A capture with a null timestamp matches only entries with no end. Matching ignores case, scheme,
    port, query and percent-encoding. Each input row, including duplicates, produces one output row.
    Timestamps are compared as wall-clock times without a time zone.
    """
    intervals = materialize(_build_intervals(entries))
    capture_time = coalesce(_to_epoch_micros(time_col), lit(_NEVER - 1))
    join_key = unique_column_name(captures, "capture")
    match_col = unique_column_name(captures, "ruling")
    keyed_df = captures.withColumn(
        join_key, struct(col(url_col).alias("url"), capture_time.alias("time"))
    )

    active_df = _as_of_join(
        _match_patterns(keyed_df.select(f"{join_key}.*").distinct(), intervals),
        intervals,
    )
    entry = struct("labels", "segments", "rank", "list_name", "pattern", "valid_from")
    best_matches = active_df.groupBy(struct("url", "time").alias(join_key)).agg(
        F.max(entry).alias(match_col)
    )

    best_match = col(match_col)
    has_host = size(_parse_url(col(join_key)["url"])["labels"]) > 0
    action = coalesce(_action_from_rank(best_match["rank"]), lit("unlisted"))
    verdict = when(has_host, action).otherwise("invalid")
    result = struct(
        verdict.alias("verdict"),
        verdict.isin("allow", "unlisted").alias("kept"),
        best_match["list_name"].alias("list_name"),
        best_match["pattern"].alias("pattern"),
        _from_epoch_micros(best_match["valid_from"]).alias("listed_at"),
    )
    return with_struct_fields(
        keyed_df.join(materialize(best_matches), join_key, "left"), result
    ).drop(join_key, match_col)


def _build_intervals(entries: DataFrame) -> DataFrame:
    changes = materialize(
        with_struct_fields(entries, _parse_url(col("pattern")))
        .select(
            text_or_empty("list_name").alias("list_name"),
            _build_pattern(col("labels"), col("segments")).alias("pattern"),
            size("labels").alias("labels"),
            size("segments").alias("segments"),
            coalesce(_to_epoch_micros("effective_at"), lit(_ALWAYS)).alias(
                "valid_from"
            ),
            array_position(lit(list(ACTIONS)), lower(trim("action"))).alias("rank"),
            coalesce(_to_epoch_micros("expires_at"), lit(_NEVER)).alias("expiry"),
        )
        .filter("labels > 0 AND rank > 0")
        .groupBy("list_name", "pattern", "labels", "segments", "valid_from")
        .agg(F.max(struct("rank", "expiry")).alias("entry"))
        .withColumn("timeline", to_json(array("list_name", "pattern")))
    )
    newest_first = OrderedRows(changes, [descending("valid_from")], within="timeline")
    valid_to = least("entry.expiry", newest_first.previous("valid_from"))
    intervals = newest_first.with_columns(
        valid_to=valid_to, rank=col("entry.rank")
    ).drop("entry")
    return intervals.filter("valid_from < valid_to").filter(
        _action_from_rank(col("rank")) != "remove"
    )


def _match_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and matching list pattern, regardless of validity period.

    Candidate patterns are capped at the most host labels and path segments of any listed pattern.
    """
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()

    def slice_lengths(parts: Column, max_length: int | None) -> Column:
        return sequence(lit(0), least(size(parts), lit(max_length or 0)))

    def build_candidates(parsed_url: Column) -> Column:
        labels = parsed_url["labels"]
        segments = parsed_url["segments"]

        def build_host_patterns(num_labels: Column) -> Column:
            host = F.slice(labels, -num_labels, num_labels)
            depths = slice_lengths(segments, max_segments)
            return transform(
                depths, lambda depth: _build_pattern(host, F.slice(segments, 1, depth))
            )

        return flatten(
            transform(
                array_remove(slice_lengths(labels, max_labels), 0), build_host_patterns
            )
        )

    salted_df = materialize(captures.withColumn("salt", F.hash("url", "time")))
    candidates = salted_df.withColumn(
        "pattern", explode(bind(_parse_url(col("url")), build_candidates))
    )
    timelines = intervals.select(
        "timeline", "list_name", "pattern", "labels", "segments"
    ).distinct()
    matched_df = join_skewed(
        candidates, materialize(timelines), "pattern", "inner", spread_by="salt"
    )
    return materialize(matched_df)


def _as_of_join(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return captures within an interval of their timeline, with its ``valid_from`` and rank."""
    interval_starts = intervals.select(
        "timeline",
        col("valid_from").alias("time"),
        array("valid_from", "valid_to", "rank").alias("span"),
    )
    events = captures.unionByName(interval_starts, allowMissingColumns=True)
    # Interval starts have a null salt, so they sort before captures with the same timestamp.
    ordered_events = OrderedRows(events, ["time", "salt"], within="timeline")
    latest_interval = col("latest")
    return (
        ordered_events.with_columns(latest=ordered_events.previous("span"))
        .filter(isnull("span") & (col("time") < latest_interval[1]))
        .withColumns({"valid_from": latest_interval[0], "rank": latest_interval[2]})
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into host ``labels`` and path ``segments``. A URL with no host has no labels."""

    def split_component(group: int, separator: str) -> Column:
        raw = regexp_extract(lower(text_or_empty(url)), _URL, group)
        decoded = try_url_decode(replace(raw, lit("+"), lit("%2b")))
        return array_remove(split(lower(trim(coalesce(decoded, raw))), separator), "")

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    def resolve_path(raw_segments: Column) -> Column:
        resolved = aggregate(raw_segments, array().cast("array<string>"), apply_segment)
        return when(array_contains(raw_segments, ".."), resolved).otherwise(
            raw_segments
        )

    segments = bind(array_remove(split_component(2, "/"), "."), resolve_path)
    return struct(split_component(1, r"\.").alias("labels"), segments.alias("segments"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _action_from_rank(rank: Column) -> Column:
    return get(lit(list(ACTIONS)), rank.cast("int") - 1)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _to_epoch_micros(col_name: str) -> Column:
    elapsed = col(col_name).cast("timestamp_ntz") - _epoch()
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def _from_epoch_micros(microseconds: Column) -> Column:
    seconds = microseconds.cast("decimal(19, 0)") / 1_000_000
    is_bounded = (microseconds > _ALWAYS) & (microseconds < _NEVER)
    return when(is_bounded, _epoch() + seconds.cast("interval day to second"))
