"""Synthetic text generators and pure-Python reference implementations shared across tests."""

import random

SYLLABLES = ("ba", "do", "fen", "gu", "ka", "mor", "ne", "pra", "su", "té", "vo", "zan")

# Columns no operator reads, with names that may collide with output or temp columns or need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "_record",
    "_key",
    "_old",
    "_id",
    "_capture",
    "label",
    "a.b",
    "chunk",
)


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Return a list of ``num_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def text(seed, num_words, syllables=SYLLABLES):
    return " ".join(generate_text(seed, num_words, syllables))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS
    )


def find_connected_components(ids, edges):
    """Map each node ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
