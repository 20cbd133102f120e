"""Point-in-time filtering of captures against URL blocklists and allowlists, in pure Spark SQL.

Lists change over time: a site may be blocked and later unblocked, so applying the current list to an old capture can
be wrong in either direction. A list is therefore stored as a history of timestamped entries, each valid until the next
entry for the same pattern. An as-of join finds the entry in effect at fetch time for each pattern a URL matches.

A pattern is a domain, which also matches its subdomains, with an optional path, which matches everything below it:
``example.org`` or ``example.org/forum/spam``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    trim,
    unix_micros,
)

from millrace.llm.columns import left_join_as_struct, flatten_struct
from millrace.operators.joins import as_of_join
from millrace.operators.measures import min_measure
from millrace.operators.rolling import running
from millrace.operators.skew import broadcast_if_small
from millrace.session import materialize

# Entry actions, from lowest to highest priority. "remove" expires the pattern's previous entry.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and userinfo, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^\s/?#:]*)(?::[0-9]*)?(/[^\s?#]*)?"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``pattern``, ``action`` and ``effective_at`` rows into ``valid_from``/``valid_to`` intervals.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for an open interval. Entries with the same pattern
    and timestamp resolve to the highest-priority action, so duplicates are harmless. Entries without a host, a
    timestamp or a known action are ignored.
    """
    priority = array_position(lit(list(ACTIONS)), lower(trim("action")))
    valid = entries.filter(
        (_extract_host("pattern") != "")
        & col("effective_at").isNotNull()
        & (priority > 0)
    )
    pattern = concat_ws(
        "/", _extract_host("pattern"), _extract_path_segments("pattern")
    )
    changes = valid.groupBy(
        pattern.alias("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
    )
    changes = changes.agg(
        element_at(lit(list(ACTIONS)), F.max(priority).cast("int")).alias("action")
    )
    with_age = materialize(changes.withColumn("age", -unix_micros("valid_from")))
    intervals = running(
        with_age,
        ["pattern"],
        ["age"],
        {"valid_to": min_measure("valid_from")},
        exclusive=True,
    )
    return intervals.select("pattern", "action", "valid_from", "valid_to").filter(
        "action != 'remove'"
    )


def filter_urls(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add ``kept`` and the best match's ``pattern``, ``action``, ``valid_from`` and ``valid_to`` to every capture.

    See :func:`build_validity_intervals` for the schema of ``entries``. Among the patterns in effect at fetch time, the
    longest domain takes precedence, then the longest path, so an allowed section of a blocked site is kept. Hosts are
    case-insensitive and paths are case-sensitive; the scheme, userinfo, port, query and fragment are ignored.

    A capture with no matching entry, including one whose URL is null or has no host, is kept with null entry columns.
    A capture without a timestamp is evaluated against the open intervals. Duplicate rows get the same result, existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_timestamp = lit("9999-12-31T00:00:00Z").cast("timestamp")
    fetch_time = coalesce(col(time_column).cast("timestamp"), max_timestamp)
    join_key = struct(col(url_column).alias("url"), fetch_time.alias("time"))

    matches = materialize(
        _find_matching_patterns(
            captures.select(join_key.alias("key")), intervals.select("pattern")
        )
    )
    versions = intervals.select(
        "pattern", col("valid_from").alias("time"), "action", "valid_to"
    )
    joined = as_of_join(
        matches.withColumn("time", col("key.time")),
        versions,
        ["pattern"],
        "time",
        "action",
    )
    active = joined.filter(
        "version IS NOT NULL AND (version.valid_to IS NULL OR time < version.valid_to)"
    )
    entry = struct(
        "pattern",
        "version.action",
        col("version.time").alias("valid_from"),
        "version.valid_to",
    )
    specificity = struct(length(substring_index("pattern", "/", 1)), length("pattern"))
    best_matches = (
        active.groupBy("key")
        .agg(max_by(entry, specificity).alias("entry"))
        .select("key", "entry.*")
    )
    annotated = flatten_struct(
        *left_join_as_struct(
            captures, join_key, broadcast_if_small(materialize(best_matches))
        )
    )
    return annotated.withColumn("kept", ~col("action").eqNullSafe("block"))


def _find_matching_patterns(captures: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair each distinct capture with every pattern that matches its URL and has ever been listed.

    Each URL is exploded into candidate patterns, capped at the longest listed domain and path.
    """
    max_sizes = patterns.agg(
        F.max(size(split(_extract_host("pattern"), r"\."))),
        F.max(size(_extract_path_segments("pattern"))),
    ).first()
    max_labels, max_segments = (lit(count or 0) for count in max_sizes)
    parsed = captures.withColumns(
        {
            "host": _extract_host("key.url"),
            "segments": _extract_path_segments("key.url"),
        }
    ).filter("host != ''")
    label_counts = sequence(lit(1), least(size(split("host", r"\.")), max_labels))
    segment_counts = sequence(lit(0), least(size("segments"), max_segments))
    exploded = parsed.withColumn("n_labels", explode(label_counts)).withColumn(
        "n_segments", explode(segment_counts)
    )
    domain = expr("substring_index(host, '.', -n_labels)")
    pattern = concat_ws("/", domain, F.slice("segments", 1, col("n_segments")))
    candidates = exploded.select("key", pattern.alias("pattern"))
    return candidates.join(
        broadcast_if_small(patterns), "pattern", "left_semi"
    ).distinct()


def _extract_host(url_column: str) -> Column:
    return btrim(lower(regexp_extract(url_column, _URL_PATTERN, 1)), lit("."))


def _extract_path_segments(url_column: str) -> Column:
    return array_remove(split(regexp_extract(url_column, _URL_PATTERN, 2), "/"), "")
