"""Check synthetic profiles against the billing sample, and approximate percentile error bounds."""

import numpy as np
import pytest

from riskloom.analytics import dataset, synthesis
from riskloom.analytics.profiles import PERCENTILES
from riskloom.plans import profiles
from tests.results import collect_by_key, collect_dicts, values
from tests.rows import make_bill, read_stored_rows


def test_regional_means_match_a_numpy_simulation(spark, sample_dir, usable, warehouse):
    count = 300_000
    rng = np.random.default_rng(0)
    sample_pdf = usable.toPandas()
    result = collect_by_key(
        profiles.expand_profiles(spark, sample_dir, warehouse.root, count), "region"
    )
    for region, region_pdf in sample_pdf.groupby("region"):
        bmi = region_pdf["imc"].astype(float)
        age = (
            rng.normal(sample_pdf["age"].mean(), sample_pdf["age"].std(), count)
            .clip(18, 64)
            .astype(int)
        )
        bmi = rng.normal(bmi.mean(), bmi.std(), count).clip(15.96, 53.13)
        smoker = rng.choice(region_pdf["fumeur"], count)
        children, female = (
            rng.choice(sample_pdf[name], count) for name in ("enfants", "sexe")
        )
        cost = (
            256 * age
            + 339 * bmi
            + 475 * children
            + 23_800 * smoker
            - 130 * female
            - 12_500
        )
        cost = rng.normal(cost, 4_500).clip(1_121, 63_770)
        base_risk_score = np.take(
            [0.15, 0.37, 0.63, 0.85], np.digitize(cost, [5_000, 15_000, 30_000])
        )
        simulated = [
            age,
            bmi,
            smoker,
            cost,
            rng.normal(base_risk_score, 0.05).clip(0, 1),
        ]
        expected = [count * len(region_pdf) / len(sample_pdf), *map(np.mean, simulated)]
        assert list(result[region].values())[1:] == pytest.approx(expected, rel=0.03)

    stored_df = warehouse.read(dataset.ANALYTICS_TABLE)
    assert len(stored_df.columns) == 14 and stored_df.dropna().count() == count
    assert all(values(dataset.build_acceptance_report(stored_df), "ok"))


def test_profiles_depend_on_seed_but_not_on_partitioning(
    spark, sample_dir, monkeypatch
):
    def generate_rows(seed):
        distributions = profiles.fit_profile_distributions(spark, sample_dir)
        return collect_dicts(synthesis.generate_profiles(distributions, 2_000, seed))

    baseline = generate_rows(42)
    monkeypatch.setattr(synthesis, "ROWS_PER_TASK", 70)
    assert generate_rows(42) == baseline != generate_rows(43)


def test_rerun_overwrites_analytics_table(spark, tables, warehouse):
    data_dir = tables(frais_medicaux=[make_bill(1)])
    for count in (50, 20):
        result_df = profiles.expand_profiles(spark, data_dir, warehouse.root, count)
    assert values(result_df, "region", "nb", "age_moy", "imc_moy") == [
        ("southwest", 20, 40, 27.5)
    ]
    assert warehouse.read(dataset.ANALYTICS_TABLE).count() == 20


def test_profile_generation_raises_on_empty_sample(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable"):
        profiles.expand_profiles(spark, empty_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "edge_dir", "empty_dir"])
def test_approximate_percentiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_with_cost = [
        row
        for row in read_stored_rows(data_dir, "profils")
        if row["cout_predit"] is not None
    ]
    costs_by_group = {}
    for row in rows_with_cost:
        costs_by_group.setdefault(("tous", ""), []).append(row["cout_predit"])
        if row["region"] is not None:
            costs_by_group.setdefault(("region", row["region"]), []).append(
                row["cout_predit"]
            )

    result = collect_dicts(profiles.approx_cost_percentiles(spark, data_dir))
    assert sorted((row["niveau"], row["region"]) for row in result) == sorted(
        costs_by_group
    )
    for row in result:
        costs = np.array(costs_by_group[row["niveau"], row["region"]])
        assert row["nb"] == len(costs)
        for name, quantile in PERCENTILES.items():
            assert (costs < row[name]).sum() <= (quantile + 0.001) * len(costs) + 1
            assert (costs <= row[name]).sum() >= (quantile - 0.001) * len(costs) - 1
