"""Test point-in-time URL filtering against a change log replay. All URLs are synthetic."""

import random
from datetime import datetime, timedelta

from riskloom.llm.url_lists import ACTIONS, filter_captures, build_validity_intervals
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.results import collect_dicts, values

ENTRIES_SCHEMA = """
    list_name string, pattern string, action string,
    effective_at timestamp_ntz, expires_at timestamp_ntz"""
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def timestamp_for_day(day_offset):
    """Return the timestamp for a day offset. Day 0 falls in the session time zone's DST gap."""
    return datetime(2025, 3, 9, 2, 30, 0, 1) + timedelta(day_offset)


def compute_expected_verdict(entries, host, path, fetched_at):
    current_actions = {}
    for name, pattern, action, start, end in sorted(
        entries,
        key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or datetime.max),
    ):
        if start <= fetched_at:
            current_actions[name, pattern] = (
                action if end is None or fetched_at < end else "remove"
            )
    matches = [(0, 0, "unlisted")]
    for (_, pattern), action in current_actions.items():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{host}".endswith(f".{domain}") and path[: len(segments)] == segments
        )
        if is_match and action != "remove":
            matches.append((len(domain), len(segments), action))
    return max(matches)[2]


def test_builds_disjoint_intervals_from_change_log(table):
    entries = [
        ("l", "HTTPS://A.example./x/", "block", None, None),
        *[("l", "a.example/x", "remove", timestamp_for_day(0), None)] * 2,
        ("l", "a.example/x", "allow", timestamp_for_day(2), timestamp_for_day(9)),
        ("l", "a.example/x", " Block", timestamp_for_day(2), timestamp_for_day(3)),
        ("l", "a.example/x", "allow", timestamp_for_day(5), None),
        (None, "a.example/x", "block", timestamp_for_day(1), timestamp_for_day(7)),
        ("l", "b.example", "block", timestamp_for_day(4), timestamp_for_day(4)),
        ("l", "c.example", None, timestamp_for_day(1), None),
        ("l", "c.example", "frown", timestamp_for_day(1), None),
        ("l", None, "block", timestamp_for_day(1), None),
    ]
    intervals = build_validity_intervals(table(entries, ENTRIES_SCHEMA))
    assert values(
        intervals, "list_name", "valid_from", "valid_to", "pattern", "action"
    ) == [
        ("", timestamp_for_day(1), timestamp_for_day(7), "a.example/x", "block"),
        ("l", None, timestamp_for_day(0), "a.example/x", "block"),
        ("l", timestamp_for_day(2), timestamp_for_day(3), "a.example/x", "block"),
        ("l", timestamp_for_day(5), None, "a.example/x", "allow"),
    ]


def test_verdicts_match_change_log_replay(table, as_if_large):
    rng = random.Random(0)
    hosts = ["a.example", "w.a.example", "x.w.a.example", "wa.example", "b.example"]
    paths = [[], ["p"], ["p", "q"], ["pq"]]
    entries = [
        (
            rng.choice("lm"),
            "/".join([rng.choice(hosts[:4]), *rng.choice(paths)]),
            rng.choice(ACTIONS),
            timestamp_for_day(start := rng.randrange(40)),
            rng.choice([None, timestamp_for_day(start + rng.randrange(6))]),
        )
        for _ in range(150)
    ]
    visits = [
        (
            rng.choice(hosts + hosts[:1] * 4),
            rng.choice(paths),
            timestamp_for_day(rng.randrange(-2, 45)),
        )
        for _ in range(700)
    ]
    captures = [
        ("/".join([f"https://{host}", *path]), fetched_at)
        for host, path, fetched_at in visits
    ]

    result = filter_captures(
        table(captures, CAPTURES_SCHEMA), table(entries, ENTRIES_SCHEMA)
    )

    expected = [
        (*row, compute_expected_verdict(entries, *visit))
        for row, visit in zip(captures, visits)
    ]
    assert values(result, "url", "fetched_at", "verdict") == sorted(expected)


def test_assigns_verdicts_to_edge_case_captures(table):
    entries = [
        ("l", "a.example/p", "block", timestamp_for_day(0), None),
        ("l", "b.example", "block", timestamp_for_day(0), timestamp_for_day(5)),
    ]
    expected = {
        (
            "HTTP://user:x@WWW.A.Example.:8080//%50/q?x=1#y",
            timestamp_for_day(0),
        ): "block",
        (" a.example/x/../p ", timestamp_for_day(1)): "block",
        ("https://a.example/p/" + "q/" * 50_000, timestamp_for_day(1)): "block",
        ("https://a.example/p/100%", None): "block",
        (
            "https://a.example/p",
            timestamp_for_day(0) - timedelta(microseconds=1),
        ): "unlisted",
        ("https://b.example@c.example/?a.example/p", timestamp_for_day(1)): "unlisted",
        ("https://b.example", timestamp_for_day(5)): "unlisted",
        ("https://b.example", None): "unlisted",
        ("http://[::1]:80/p", timestamp_for_day(1)): "unlisted",
        ("https:///p", timestamp_for_day(1)): "invalid",
        ("not an address", timestamp_for_day(1)): "invalid",
        ("", timestamp_for_day(1)): "invalid",
        (None, None): "invalid",
    }
    captures = with_conflicting_columns(
        table(list(expected), CAPTURES_SCHEMA)
    ).selectExpr("*", "0 pattern")

    rows = collect_dicts(
        filter_captures(
            captures, with_conflicting_columns(table(entries, ENTRIES_SCHEMA))
        )
    )

    assert_conflicting_columns_preserved(rows)
    assert {(row["url"], row["fetched_at"]): row["verdict"] for row in rows} == expected
    output_columns = ("verdict", "kept", "list_name", "pattern", "listed_at")
    assert {tuple(map(row.get, output_columns)) for row in rows} == {
        ("block", False, "l", "a.example/p", timestamp_for_day(0)),
        ("unlisted", True, None, None, None),
        ("invalid", False, None, None, None),
    }


def test_empty_lists_and_no_captures(table):
    capture = ("a.example", timestamp_for_day(0))
    entry = ("l", "a.example", "block", None, None)
    unlisted_df = filter_captures(
        table([capture], CAPTURES_SCHEMA), table([], ENTRIES_SCHEMA)
    )
    assert values(unlisted_df, "verdict") == ["unlisted"]
    assert (
        filter_captures(
            table([], CAPTURES_SCHEMA), table([entry], ENTRIES_SCHEMA)
        ).count()
        == 0
    )
