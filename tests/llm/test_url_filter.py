"""Tests for URL filtering. All URLs and filter list entries are synthetic."""

import random

from millrace.llm.url_filter import filter_urls, build_validity_intervals
from tests.llm.corpus import with_conflicting_columns
from tests.support.events import get_physical_plan, table
from tests.support.results import assert_rows


def _make_filter_entries_df(spark, *rows):
    return table(spark, "pattern STRING, action STRING, effective_at TIMESTAMP", rows)


def _make_captures_df(spark, rows):
    return table(
        spark,
        "page_id INT, url STRING, fetched_at TIMESTAMP",
        [(page_id, *row) for page_id, row in enumerate(rows)],
    )


def test_builds_validity_intervals_and_breaks_ties_by_action_priority(spark):
    history = [
        ("A.test.", "block", 10),
        ("a.test", " Remove", 20),
        ("http://a.test/", "allow", 30),
    ]
    tied_entries = [
        ("b.test/x", action, 5) for action in ("allow", "block", "block", "remove")
    ]
    invalid_entries = [
        (None, "block", 1),
        ("/x", "block", 1),
        ("a.test", None, 1),
        ("a", "ban", 1),
        ("a", "block", None),
    ]
    expected = [
        ("a.test", "block", 10, 20),
        ("a.test", "allow", 30, None),
        ("b.test/x", "block", 5, None),
    ]
    assert_rows(
        build_validity_intervals(
            _make_filter_entries_df(spark, *history, *tied_entries, *invalid_entries)
        ),
        expected,
    )


def test_filter_results_match_brute_force_search(spark):
    rng = random.Random(0)
    hosts = ["a.test"] * 5 + ["x.a.test", "y.x.a.test", "xa.test", "test"]
    paths = ["", "/p", "/p/q", "/pq", "/P"]
    entries = {
        (rng.choice(hosts), rng.choice(paths), rng.randrange(30)): rng.choice(
            ["block", "allow", "remove"]
        )
        for _ in range(70)
    }
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-2, 32))
        for _ in range(900)
    ]

    def get_expected_result(host, path, time):
        active_entries = {
            (h, p): entries[h, p, t] for h, p, t in sorted(entries) if t <= time
        }
        matches = [
            (len(h), len(p), h + p, action != "block")
            for (h, p), action in active_entries.items()
            if action != "remove"
            and f".{host}".endswith(f".{h}")
            and f"{path}/".startswith(f"{p}/")
        ]
        return max(matches, default=(None, True))[-2:]

    result_df = filter_urls(
        _make_captures_df(
            spark, [(f"https://{host}{path}", time) for host, path, time in captures]
        ),
        _make_filter_entries_df(
            spark,
            *(
                (host + path, action, time)
                for (host, path, time), action in entries.items()
            ),
        ),
    )
    assert_rows(
        result_df.select("page_id", "pattern", "kept"),
        [(page_id, *get_expected_result(*row)) for page_id, row in enumerate(captures)],
    )
    assert not [
        node
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
        if node in get_physical_plan(result_df)
    ]


def test_handles_edge_case_urls_null_timestamps_duplicates_and_conflicting_columns(
    spark,
):
    blocked_urls = [
        "HTTP://user:pw@WWW.Bad.Test.:8080//x?q#f",
        " bad.test",
        "//bad.test?x",
        "bad.test/" + "a/" * 100_000,
    ]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://",
        "http://bad.test@good.test/bad.test",
        "http://[::1]/",
        "x." * 100_000,
    ]
    rows = [
        *((url, 1) for url in [*blocked_urls, *allowed_urls]),
        ("bad.test", None),
        ("bad.test", None),
        ("old.test", None),
    ]
    entries_df = _make_filter_entries_df(
        spark,
        ("bad.test", "block", 0),
        ("old.test", "block", 0),
        ("old.test", "remove", 9),
    )
    result_df = filter_urls(
        with_conflicting_columns(
            _make_captures_df(spark, rows), "kept", "action", "time"
        ),
        with_conflicting_columns(entries_df),
    )
    expected_kept = (
        [False] * len(blocked_urls) + [True] * len(allowed_urls) + [False, False, True]
    )
    assert_rows(
        result_df.select("page_id", "kept", "time"),
        [(*row, "stranger") for row in enumerate(expected_kept)],
    )


def test_handles_empty_inputs(spark):
    assert_rows(
        filter_urls(
            _make_captures_df(spark, [("a.test", 1)]), _make_filter_entries_df(spark)
        ).select("kept"),
        [(True,)],
    )
    assert_rows(
        filter_urls(
            _make_captures_df(spark, []),
            _make_filter_entries_df(spark, ("a.test", "block", 0)),
        ),
        [],
    )
