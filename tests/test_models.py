"""Validate the models against slow reference implementations, simulated ground truth and held-out data."""

import itertools
import math
from statistics import NormalDist

import numpy as np
import pytest

from micspark.models import (
    classification,
    clustering,
    country_effects,
    distribution_fits,
    elevation_risk,
    forecasting,
    imputation,
    normal,
    wild_type,
)
from micspark.plans.estimates import queries
from tests.awkward_archive import DRUGS
from tests.builders import (
    AB,
    KP,
    SA,
    at,
    make_fact,
    make_facts_df,
    genome,
    genomes,
    collect_rows,
    collect_sorted_rows,
)


def make_single_isolate_facts(levels, antibiotic="meropenem"):
    return [make_fact(f"g{i}", antibiotic, level) for i, level in enumerate(levels)]


def test_normal_log_mass_is_accurate_in_extreme_tails():
    low, high = np.array([[-np.inf, -1, 36, -np.inf, 400], [0, 1, np.inf, -36, 401]])
    log_tail = math.log(math.erfc(36 / math.sqrt(2)) / 2)
    expected = [
        math.log(0.5),
        math.log(math.erf(0.5**0.5)),
        log_tail,
        log_tail,
        -80006.910409,
    ]
    assert normal.log_mass(low, high) == pytest.approx(expected, rel=1e-10)


def test_censored_fit_maximises_likelihood_and_recovers_true_parameters(spark):
    true_levels = np.ceil(np.random.default_rng(0).normal(2.5, 2.0, 3000))
    readings = [
        ("<=", 0) if level <= 0 else (">", 3) if level > 3 else (None, level)
        for level in true_levels
    ]
    records = [
        make_fact(level=level, measurement_sign=sign) for sign, level in readings
    ]
    narrow_range_records = [
        make_fact(antibiotic="colistin", level=level % 2) for level in range(30)
    ]
    [(_, _, n, n_censored, fitted_mic, sd)] = collect_rows(
        distribution_fits.fit_censored_mic(
            make_facts_df(spark, records + narrow_range_records)
        )
    )

    def log_likelihood(mu, sigma):
        cdf = NormalDist(mu, sigma).cdf
        return sum(
            math.log({"<=": cdf(s), ">": 1 - cdf(s), None: cdf(s) - cdf(s - 1)}[sign])
            for sign, s in readings
        )

    mean = math.log2(fitted_mic)
    assert (n, n_censored) == (3000, sum(sign is not None for sign, _ in readings))
    assert (mean, sd) == pytest.approx((2.5, 2.0), abs=0.15)
    perturbations = itertools.product([0, -1e-5, 1e-5], repeat=2)
    assert max(
        perturbations, key=lambda delta: log_likelihood(mean + delta[0], sd + delta[1])
    ) == (0, 0)


def test_mixture_fit_matches_reference_expectation_maximisation(spark):
    rng = np.random.default_rng(0)
    samples = {
        "two peaks": np.rint([*rng.normal(-2, 1, 300), *rng.normal(4, 1, 100)]),
        "narrow": [0] * 11 + [1],
    }
    records = [
        row
        for drug, levels in samples.items()
        for row in make_single_isolate_facts(levels, drug)
    ]
    records += make_single_isolate_facts(
        [3] * 20, "constant"
    ) + make_single_isolate_facts(range(9), "few")
    fits = {
        row[1]: row[3:]
        for row in collect_rows(
            distribution_fits.fit_mic_subpopulations(make_facts_df(spark, records))
        )
    }
    assert fits.keys() == samples.keys()
    for drug, levels in samples.items():
        x = np.array(levels, dtype=float)[:, None]
        weights = np.array([0.5, 0.5])
        means = x.mean() + x.std() * np.array([-1, 1])
        variance = x.var()
        for _ in range(50):
            posteriors = weights * np.exp(-((x - means) ** 2) / (2 * variance))
            posteriors /= posteriors.sum(axis=1, keepdims=True)
            weights = posteriors.mean(axis=0)
            means = (posteriors * x).sum(axis=0) / posteriors.sum(axis=0)
            variance = max((posteriors * (x - means) ** 2).sum() / len(x), 0.25)
        assert fits[drug] == pytest.approx(
            (*2**means, weights[1], variance**0.5), rel=1e-9
        )


def test_bootstrap_interval_matches_direct_resampling(spark, heatmap):
    rng = np.random.default_rng(0)
    levels = rng.integers(-6, 9, 24)
    records = make_facts_df(
        spark,
        make_single_isolate_facts(levels)
        + make_single_isolate_facts(range(9), "colistin"),
    )
    [interval] = collect_rows(distribution_fits.bootstrap_median_mic(records, heatmap))
    quantiles = np.quantile(
        np.median(rng.choice(levels, (50_000, 24)), axis=1), [0.01, 0.05, 0.95, 0.99]
    )
    assert interval[:4] == (KP, "meropenem", 24, np.median(levels))
    assert (
        quantiles[0] <= interval[4] <= quantiles[1]
        and quantiles[2] <= interval[5] <= quantiles[3]
    )
    assert collect_rows(
        distribution_fits.bootstrap_median_mic(records.repartition(3), heatmap)
    ) == [interval]


@pytest.mark.parametrize("resistant", [0, 400, 2500, 13_500])
def test_wild_type_cutoff_is_robust_to_resistant_majority(spark, resistant):
    rng = np.random.default_rng(0)
    levels = np.ceil([*rng.normal(-2.3, 0.8, 1500), *rng.normal(5, 1, resistant), -12])
    records = [
        row | {"pmid": str(i % 6)}
        for i, row in enumerate(make_single_isolate_facts(levels))
    ]
    uncited = make_single_isolate_facts([1] * 12, "colistin")
    constant_fit, fit = (
        wild_type.estimate_wild_type_cutoffs(make_facts_df(spark, records + uncited))
        .orderBy("antibiotic")
        .collect()
    )
    assert (math.log2(fit.wild_type_mic), fit.sd_log2) == pytest.approx(
        (-2.3, 0.8), abs=0.11
    )
    assert (fit.cutoff_mic, fit.studies, fit.tentative) == (1.0, 6, False)
    assert fit.non_wild_type_share == pytest.approx(resistant / len(levels), abs=0.01)
    assert (
        constant_fit.non_wild_type_share,
        constant_fit.studies,
        constant_fit.tentative,
    ) == (0.0, 0, True)


def test_country_effects_match_closed_form_ridge_solution(spark):
    rng = np.random.default_rng(0)
    countries = ["", "Kenya", "USA", "Île", "apart"]
    observations = [
        (rng.integers(3), rng.integers(4), rng.integers(-4, 6)) for _ in range(200)
    ] + [(3, 4, 2)]
    records = [
        make_fact(f"g{n}", f"drug{drug}", level)
        for n, (drug, _, level) in enumerate(observations)
    ]
    metadata = [
        genome(f"g{n}", countries[country])
        for n, (_, country, _) in enumerate(observations)
    ]
    metadata += [genome("g0", "outdated", fetched_at=at(-1)), genome("stateless")]

    design = np.array(
        [np.eye(9)[drug] + np.eye(9)[4 + country] for drug, country, _ in observations]
    )
    levels = np.array([level for *_, level in observations])
    effects = np.linalg.solve(
        design.T @ design + np.diag([0] * 4 + [1] * 5), design.T @ levels
    )[4:]

    records = make_facts_df(spark, [*records, make_fact("stateless")])
    adjusted = country_effects.estimate_country_adjusted_mic(
        records, genomes(spark, metadata)
    )
    assert {row[0]: row[1:] for row in collect_rows(adjusted)} == {
        country: pytest.approx(
            (mask.sum(), 2 ** levels[mask].mean(), 2**effect), rel=1e-9
        )
        for country, mask, effect in zip(countries, design.T[4:] == 1, effects)
    }


def make_correlated_isolates(count):
    rng = np.random.default_rng(0)
    return {
        f"g{n}": np.rint(rng.choice([0, 5]) + rng.normal(0, 0.7, 6))
        for n in range(count)
    }


def test_imputation_has_no_target_leakage(spark, heatmap):
    training_records = [
        make_fact(name, *reading)
        for name, levels in make_correlated_isolates(200).items()
        for reading in zip(DRUGS, levels)
    ]
    training_records += [
        make_fact("off panel", "rare drug"),
        make_fact("alone", organism=SA),
        make_fact("x", organism="Unknown"),
    ]

    def impute_probe(amikacin_level):
        probe = [
            make_fact("probe", "amikacin", amikacin_level),
            *(make_fact("probe", drug, 5) for drug in DRUGS[1:4]),
        ]
        rows = collect_rows(
            imputation.impute_levels(
                make_facts_df(spark, training_records + probe), heatmap
            )
        )
        assert len(rows) == 203 * 6 and all(math.isfinite(row[4]) for row in rows)
        return {
            drug: (level, estimate)
            for _, name, drug, level, estimate in rows
            if name == "probe"
        }

    high, low = impute_probe(5), impute_probe(-5)
    assert (high["amikacin"][0], low["amikacin"][0]) == (5, -5)
    assert high["amikacin"][1] == pytest.approx(low["amikacin"][1], abs=1e-9)
    assert high["meropenem"] == (None, pytest.approx(5, abs=0.7))


def test_imputation_uses_least_tested_drug_as_predictor(spark, heatmap):
    rng = np.random.default_rng(0)
    levels = rng.integers(-6, 7, 400)
    records = [
        make_fact(f"g{n}", drug, level)
        for n, level in enumerate(levels)
        for drug in ("amikacin", "rare twin")
    ]
    records += [
        make_fact(f"other{n}", f"common{drug}", rng.integers(5))
        for n in range(420)
        for drug in range(60)
    ]
    metrics = imputation.imputation_error(
        imputation.impute_levels(make_facts_df(spark, records), heatmap)
    ).first()
    assert (
        metrics.measured_cells == 400
        and metrics.held_out_rmse < 0.25 * metrics.baseline_rmse
    )


def test_imputation_outperforms_pair_mean_baseline(spark, data_dir, tmp_path):
    cells = (
        queries.impute_untested_mics(spark, data_dir, str(tmp_path)).toPandas().dropna()
    )
    rmse = ((cells["estimate"] - cells["level"]) ** 2).mean() ** 0.5
    pair_means = cells.groupby(["organism", "antibiotic"])["level"].transform("mean")
    baseline_rmse = ((pair_means - cells["level"]) ** 2).mean() ** 0.5
    assert rmse <= 0.7 * baseline_rmse
    reported = spark.read.parquet(str(tmp_path / "imputation_error")).first()
    assert tuple(reported) == pytest.approx((len(cells), rmse, baseline_rmse))


def test_elevation_risk_has_no_target_leakage(spark, clinical):
    training_records = [
        make_fact(f"g{n}", level=6 * (n % 10 in (0, 2, 4, 6, 7))) for n in range(400)
    ]
    metadata = [genome(f"g{n}", "USA" if n % 2 else "Kenya") for n in range(399)] + [
        genome("probe", "Kenya")
    ] * 2

    def predict_risks(probe_level):
        records = make_facts_df(
            spark, [*training_records, make_fact("probe", level=probe_level)]
        )
        predictions = elevation_risk.predict_elevated(
            records, genomes(spark, metadata), clinical
        )
        assert predictions.count() == 401
        return {
            row[0]: row[1:]
            for row in collect_rows(predictions, "genome_id", "elevated", "probability")
        }

    high, low = predict_risks(6), predict_risks(0)
    assert (
        high["probe"] == (True, pytest.approx(low["probe"][1])) and not low["probe"][0]
    )
    assert high["probe"][1] > 0.7 > 0.3 > high["g1"][1]


def test_origin_features_improve_auc_over_pair_baseline(spark, data_dir, tmp_path):
    predictions = queries.predict_elevated_mic(
        spark, data_dir, str(tmp_path)
    ).toPandas()

    def roc_auc(scores):
        positives = scores[predictions["elevated"]].to_numpy()
        negatives = scores[~predictions["elevated"]].to_numpy()
        return (np.sign(positives[:, None] - negatives).mean() + 1) / 2

    pair_rates = predictions.groupby(["organism", "antibiotic"])["elevated"].transform(
        "mean"
    )
    assert roc_auc(predictions["probability"]) > roc_auc(pair_rates) > 0.6
    reported = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "prediction_quality")),
            "predictor",
            "roc_auc",
        )
    )
    assert reported["model"] == pytest.approx(
        roc_auc(predictions["probability"]), abs=1e-4
    )


def test_clustering_recovers_simulated_clusters(spark, heatmap):
    rng = np.random.default_rng(0)
    centroids = np.array([[0] * 6, [8, 8, 0, 0, 0, 0], [0, 0, 0, 8, 8, 8], [8] * 6])
    true_labels = np.repeat(range(4), [150, 50, 30, 10])
    profiles = centroids[true_labels] + rng.integers(-1, 2, (240, 6))
    records = [
        make_fact(f"{n:03}", *reading)
        for n, levels in enumerate(profiles)
        for reading in zip(DRUGS, levels)
    ]
    records += [
        make_fact(f"{n}", drug, n % 2, organism=AB) for n in range(5) for drug in DRUGS
    ]
    members, clusters = clustering.cluster_profiles(
        make_facts_df(spark, records), heatmap
    )

    means = np.array(
        [profiles[true_labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assignments = collect_sorted_rows(members)
    assert [row[2:] for row in assignments[:5]] == [(n % 2 + 1, 0.0) for n in range(5)]
    assert [row[2] for row in assignments[5:]] == list(true_labels + 1)
    assert [row[3] for row in assignments[5:]] == pytest.approx(
        np.linalg.norm(profiles - means[true_labels], axis=1)
    )
    assert collect_sorted_rows(clusters)[2] == (
        KP,
        1,
        150,
        DRUGS,
        pytest.approx(means[0]),
    )


def test_clusters_explain_most_of_the_variance(spark, data_dir, tmp_path):
    members = queries.cluster_antibiograms(spark, data_dir, str(tmp_path)).toPandas()
    for organism, clusters in (
        spark.read.parquet(str(tmp_path / "typical_profiles"))
        .toPandas()
        .groupby("organism")
    ):
        means = np.stack(clusters["mean_profile"])
        sizes = clusters["isolates"].to_numpy()
        between_ss = sizes @ (
            (means - np.average(means, axis=0, weights=sizes)) ** 2
        ).sum(axis=1)
        within_ss = (
            members.loc[members["organism"] == organism, "distance"] ** 2
        ).sum()
        assert within_ss <= 0.5 * (within_ss + between_ss)
        assert sorted(clusters["cluster"]) == [1, 2, 3, 4] and sizes.all()


def test_classification_has_no_label_leakage(spark):
    training_records = [make_fact(f"k{n}", "meropenem", n % 2) for n in range(6)]
    training_records += [
        make_fact(f"s{n}", drug, 1, organism=SA)
        for n in range(4)
        for drug in ("meropenem", "oxacillin")
    ]
    probe_results = []
    for label in (KP, SA, AB, "Unknown"):
        probe = [
            make_fact("probe", drug, 1, organism=label)
            for drug in ("meropenem", "oxacillin")
        ]
        predictions = classification.classify_organisms(
            make_facts_df(spark, training_records + probe)
        )
        probe_results += collect_rows(
            predictions.where("genome_id = 'probe'"), "predicted_organism", "confidence"
        )
    assert (
        probe_results == [(SA, pytest.approx(probe_results[0][1]))] * 4
        and 0.5 < probe_results[0][1] < 1
    )


def test_prediction_is_null_without_other_labelled_isolates(spark):
    unknown = make_fact("u", organism="Unknown")
    assert collect_rows(
        classification.classify_organisms(make_facts_df(spark, [unknown]))
    ) == [("Unknown", "u", None, None)]
    predictions = classification.classify_organisms(
        make_facts_df(spark, [make_fact("k"), unknown])
    )
    assert collect_sorted_rows(predictions) == [
        (KP, "k", None, None),
        ("Unknown", "u", KP, 1.0),
    ]


def test_most_labelled_isolates_are_classified_correctly(spark, data_dir, tmp_path):
    labelled = queries.classify_unknown_organisms(spark, data_dir, str(tmp_path)).where(
        "organism != 'Unknown'"
    )
    accuracy = (
        labelled.where("organism = predicted_organism").count() / labelled.count()
    )
    reported = (
        spark.read.parquet(str(tmp_path / "classification_accuracy"))
        .where("organism = 'TOTAL'")
        .first()
    )
    assert reported.held_out_accuracy == pytest.approx(accuracy) and accuracy > 0.9


def test_forecasts_follow_trend_and_flag_volume_drops(spark):
    volumes = {
        "steady": [100] * 10,
        "growing": [20 * year for year in range(1, 11)],
        "collapsed": [100, 110, 95, 105, 100, 98, 104, 99, 103, 12],
        "silent": [50] * 5 + [0] * 5,
        "new": [0] * 9 + [7],
    }
    records = [
        make_fact(organism=name, year_inserted=year)
        for name, counts in volumes.items()
        for year, count in [*enumerate(counts, 2017), (2027, 1), (None, 1)]
        for _ in range(count)
    ]
    forecasts = {
        row.organism: row
        for row in forecasting.forecast_record_volume(
            make_facts_df(spark, records)
        ).collect()
    }
    steady = forecasts["steady"]
    growing = forecasts["growing"]
    new = forecasts["new"]
    assert {name for name, row in forecasts.items() if row.falling_off} == {
        "collapsed",
        "silent",
    }
    assert (steady.forecast_year, steady.forecast_records) == (
        2027,
        100,
    ) and steady.low < 100 < steady.high
    assert (
        growing.forecast_records == pytest.approx(220, rel=0.05)
        and growing.backtest_mae < growing.naive_mae
    )
    assert (new.years_observed, new.last_year_records, new.low) == (1, 7, None)


@pytest.mark.parametrize("sample, allowed", [("sf0.1", 1), ("sf0.01", 1.01)])
def test_forecast_mae_is_within_tolerance_of_naive_baseline(
    spark, data_dir, sample, allowed
):
    """In the small sample, smoothing is selected for one series but is 0.6% worse than the baseline in later years."""
    forecasts = queries.forecast_record_volume(
        spark, data_dir.replace("sf0.01", sample)
    ).collect()
    assert len(forecasts) == 7 and all(
        row.backtest_mae <= allowed * row.naive_mae for row in forecasts
    )
