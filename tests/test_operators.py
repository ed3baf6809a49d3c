"""Compare the skew-safe operators with plain Python and native Spark on data with a hot key."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from riskloom.functions.literals import small_table
from riskloom.operators import joins, selection
from riskloom.operators.distributions import equal_width_histograms, summarize
from riskloom.operators.ordering import (
    OrderedRows,
    descending,
    with_row_number,
    with_unique_id,
)
from riskloom.operators.validation import first_failed_rule, find_violations
from riskloom.sources.workspace import materialize
from tests.results import assert_same_rows, collect_by_key, collect_dicts, values

HOT_KEY = 7
ROW_COUNT = 3_000


@pytest.fixture(scope="module")
def events():
    """Generate (id, key, value) rows with sparse IDs. About 1/3 have the hot key, 1/6 a null key."""
    rng = random.Random(1)
    skewed_keys = [HOT_KEY, HOT_KEY, None]
    return [
        (
            rng.getrandbits(64) - 2**63,
            rng.choice(skewed_keys) if rng.random() < 0.5 else rng.randrange(100),
            rng.randrange(50) if rng.random() < 0.01 else None,
        )
        for _ in range(ROW_COUNT)
    ]


@pytest.fixture
def table(spark, events):
    return small_table(spark, events, "id bigint, key bigint, value bigint")


def largest_task_share(df):
    partition_sizes = Counter(
        row["task"]
        for row in collect_dicts(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_global_row_numbers_are_consecutive(table, events, as_if_large):
    numbered_df = with_row_number(table, "number", ["id"], start=10)
    assert values(numbered_df, "number", "id") == list(
        enumerate(sorted(e[0] for e in events), 10)
    )
    assert largest_task_share(numbered_df) < 0.2


def test_row_numbers_and_previous_values_span_slice_boundaries(
    table, events, as_if_large
):
    counts = Counter()
    last_non_null = {}
    expected = []
    for row_id, key, value in sorted(events, key=lambda event: -event[0]):
        counts[key] += 1
        expected.append((row_id, counts[key], last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value

    ordered = OrderedRows(table, [descending("id")], within="key")
    result_df = ordered.with_columns(
        number=ordered.row_number(), before=ordered.previous("value")
    )
    assert values(result_df, "id", "number", "before") == sorted(expected)
    assert largest_task_share(result_df) < 0.2


def test_row_number_handles_empty_input(table, as_if_large):
    assert (
        collect_dicts(with_row_number(table.limit(0), "number", ["id"], within="key"))
        == []
    )


@pytest.mark.parametrize("files", [1, 5])
def test_unique_ids_are_assigned_without_shuffle(table, files, capsys):
    materialized_df = materialize(table.repartition(files))
    assert values(with_unique_id(materialized_df, "n", start=10), "n") == list(
        range(10, 10 + ROW_COUNT)
    )
    hot_key_df = with_unique_id(materialized_df.filter(col("key") == HOT_KEY), "n")
    assert (
        len(collect_by_key(hot_key_df, "n"))
        == table.filter(col("key") == HOT_KEY).count()
    )
    assert collect_dicts(with_unique_id(materialized_df.filter("key < 0"), "n")) == []
    hot_key_df.explain()
    assert "partitioning" not in capsys.readouterr().out


def test_detects_hot_keys(table, as_if_large):
    assert {HOT_KEY, None} <= set(joins.find_hot_keys(table, "key"))
    assert joins.find_hot_keys(table, "id") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, table, as_if_large, how):
    lookup_df = spark.range(1, 100, 2).selectExpr("id AS key", "string(id) AS name")
    salted_df = joins.join_skewed(table, lookup_df, "key", how, spread_by="id")
    assert_same_rows(
        collect_dicts(salted_df), collect_dicts(table.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, table, as_if_large):
    counts_df = table.groupBy("key").count()
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        assert largest_task_share(table.join(counts_df, "key", "left")) > 0.3
        assert (
            largest_task_share(joins.join_skewed(table, counts_df, "key", "left", "id"))
            < 0.2
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)


def test_anti_join_handles_small_and_large_targets(spark):
    batch_df = spark.range(-3, 3).withColumn("payload", lit("x"))
    for target_df in (spark.range(10), spark.range(3_000_000)):
        assert values(joins.anti_join(batch_df, target_df, "id"), "id") == [-3, -2, -1]


def test_key_pushdown_requires_small_batch_and_large_table(spark):
    small_df = spark.range(3)
    medium_df = spark.range(10)
    large_df = spark.range(3_000_000)
    assert joins.push_down_batch_keys(small_df, large_df, "id").count() == 3
    assert joins.push_down_batch_keys(small_df, medium_df, "id") is medium_df
    assert joins.push_down_batch_keys(large_df, large_df, "id") is large_df


def test_first_and_last_per_key_preserve_nulls(table, events):
    groups = defaultdict(list)
    for event in events:
        groups[event[1]].append(event)
    for deduplicate, reference_fn in (
        (selection.first_per_key, min),
        (selection.last_per_key, max),
    ):
        expected = sorted(reference_fn(group) for group in groups.values())
        assert values(deduplicate(table, ["key"], ["id"]), *table.columns) == expected


def test_ties_share_a_rank_and_leave_gaps(spark):
    rows = list(enumerate([9, 9, 8, *500 * [7], 6, None]))
    scores_df = small_table(spark, rows, "id int, score int")
    rank_counts = Counter(
        values(selection.top_with_ties(scores_df, "score", 5), "rang")
    )
    assert rank_counts == {1: 2, 3: 1, 4: 500}


@pytest.mark.parametrize("offset", [0, 850, 950, ROW_COUNT - 30, ROW_COUNT])
def test_pagination_with_small_and_large_offsets(table, events, offset):
    ids = sorted(event[0] for event in events)
    page_df = selection.paginate(table, ["id"], offset, size=5_000)
    assert (
        values(page_df, "rang", "id") == list(enumerate(ids, 1))[offset : offset + 100]
    )


def test_deep_pagination_within_groups(table, events):
    ids = sorted(event[0] for event in events if event[1] == HOT_KEY)
    page_df = selection.paginate(table, ["id"], 950, 60, within="key")
    assert values(page_df, "id") == ids[950:1_010] != []


@pytest.mark.parametrize(("offset", "size"), [(-1, 10), (0, 0)])
def test_pagination_rejects_invalid_offset_or_size(table, offset, size):
    with pytest.raises(ValueError):
        selection.paginate(table, ["id"], offset, size)


def test_summary_statistics_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.normal(size=2_001) * 10.0 ** rng.integers(-30, 30, 2_001),
        "narrow": 1e3 + rng.random(1_000),
        "spike": np.concatenate([np.zeros(700), rng.normal(size=1_400)]),
        None: np.array([5e-324, -2.0]),
    }
    rows = [
        (name, value) for name, samples in groups.items() for value in [*samples, None]
    ]
    quantiles = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 0.99, "top": 1.0}
    samples_df = small_table(spark, [*rows, ("blank", None)], "name string, x double")
    summaries = collect_by_key(
        summarize(samples_df, ["name"], col("x"), quantiles), "name"
    )

    assert list(summaries.pop("blank").values()) == ["blank", 1, 0, *9 * [None]]
    for name, x in groups.items():
        stats = [len(x) + 1, len(x), x.mean(), x.std(ddof=1), x.min(), x.max()]
        expected = [*stats, *np.quantile(x, list(quantiles.values()))]
        assert list(summaries[name].values())[1:] == pytest.approx(
            expected, rel=1e-9, abs=1e-300
        )


def test_histograms_handle_varying_constant_and_null_columns(spark):
    columns = {
        "ordinary": col("id") * col("id"),
        "constant": lit(3),
        "missing": lit(None),
    }
    histograms_df = equal_width_histograms(spark.range(5), columns, bins=8)
    counts = [2, 0, 1, 0, 1, 0, 0, 1]
    assert values(histograms_df, *histograms_df.columns) == [
        ("constant", 0, 3, 3, 5),
        *(("ordinary", n, 2 * n, 2 * n + 2, count) for n, count in enumerate(counts)),
    ]


def test_null_fails_validation_but_passes_a_constraint(spark):
    df = small_table(
        spark, [(1, 1, 1), (2, None, -1), (3, -1, -1)], "id int, a int, b int"
    )
    rules = {"a": "a > 0", "b": "b > 0"}
    validated_df = df.withColumn("motif", first_failed_rule(rules))
    assert values(validated_df, "id", "motif") == [(1, None), (2, "a"), (3, "a")]
    assert values(find_violations(df, "id", rules), "cle", "colonne") == [
        (2, "b"),
        (3, "a"),
        (3, "b"),
    ]
