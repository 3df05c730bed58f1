"""Tests that validate models against holdout years and brute-force reference fits."""

import json
import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from pawledger.models import outcomes, queries
from pawledger.models.forecast import forecast_intake
from pawledger.models.segments import segment_shelters
from pawledger.models.shrinkage import fit_prior
from pawledger.models.weights import estimate_weights
from pawledger.models.token_model import TokenModel, apply_stored_model
from pawledger.sources.tables import literal_table, literal_table, read_tables
from pawledger.statements import statement
from tests.awkward import generate_edge_case_tables
from tests.building import notice, table, update, values
from tests.comparing import assert_same_rows, run_sql

UNAMBIGUOUS_NOTICES_SQL = f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({statement("parsed_notices")}) WHERE desertionno IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY desertionno) = 1 AND found_on IS NOT NULL
"""
STAYS_SQL = f"""
    SELECT desertionno, year(min(changed_on)) AS year, (min(changed_on) FILTER (is_closed) - min(changed_on)) AS days
    FROM ({statement("notice_versions")}) GROUP BY desertionno HAVING NOT bool_or(is_closed AND version_no = 1)
"""


@pytest.fixture(params=["small_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def fetch_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def test_adoption_model_meets_auc_threshold_on_holdout_year(spark, data):
    predictions_df = queries.adoption_model(spark, data)
    predictions = predictions_df.collect()
    labels_sql = f"SELECT desertionno, if(is_closed, is_adopted = 1, NULL) FROM ({UNAMBIGUOUS_NOTICES_SQL}) WHERE year(found_on) > 2024"
    assert_same_rows([row[:2] for row in predictions], fetch_rows(labels_sql, data))
    closed_pdf = pd.DataFrame(
        [row for row in predictions if row.adopted is not None],
        columns=predictions_df.columns,
    )
    n_pos = closed_pdf.adopted.sum()
    n_neg = (~closed_pdf.adopted).sum()
    roc_auc = (
        closed_pdf.adoption_chance.rank()[closed_pdf.adopted].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.70
    assert outcomes.evaluate_adoption_predictions(
        predictions_df
    ).first().roc_area == pytest.approx(roc_auc, abs=1e-4)


def test_remarks_model_beats_majority_class_baseline(spark, data):
    predictions = queries.outcome_from_remarks(spark, data).collect()
    closed_sql = f"FROM ({UNAMBIGUOUS_NOTICES_SQL}) WHERE is_closed AND year(found_on)"
    assert_same_rows(
        [row[:2] for row in predictions],
        fetch_rows(f"SELECT desertionno, outcome {closed_sql} > 2024", data),
    )
    [(majority_class,)] = fetch_rows(f"SELECT mode(outcome) {closed_sql} <= 2024", data)
    accuracy_gain = np.mean(
        [
            (row.outcome == row.predicted_outcome) - (row.outcome == majority_class)
            for row in predictions
        ]
    )
    assert accuracy_gain >= 0.04


def test_stay_model_beats_median_baseline(spark, large_data):
    predictions = queries.days_to_outcome_model(spark, large_data).collect()
    stays = fetch_rows(STAYS_SQL, large_data)
    assert_same_rows(
        [row[:2] for row in predictions],
        [(key, days) for key, year, days in stays if year > 2024],
    )
    median = np.median(
        [days for _, year, days in stays if year <= 2024 and days is not None]
    )
    actual, predicted = np.array(
        [row[1:] for row in predictions if row.actual_days is not None]
    ).T
    error_ratio = np.abs(actual - predicted).sum() / np.abs(actual - median).sum()
    assert error_ratio <= 0.95


def test_weight_imputation_halves_median_baseline_error(spark, data):
    predictions = queries.impute_weight(spark, data).collect()
    animals = fetch_rows(
        f"SELECT desertionno, nullif(kg, 0), year(found_on) FROM ({UNAMBIGUOUS_NOTICES_SQL})",
        data,
    )
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in animals])
    assert all(
        row.filled_kg == (row.known_kg or row.estimated_kg) for row in predictions
    )
    median = np.median([kg for _, kg, year in animals if kg and year <= 2024])
    holdout_keys = {key for key, kg, year in animals if kg and year > 2024}
    actual, predicted = np.array(
        [row[1:3] for row in predictions if row.desertionno in holdout_keys]
    ).T
    error_ratio = (
        np.abs(np.log(predicted / actual)).sum() / np.abs(np.log(median / actual)).sum()
    )
    assert error_ratio <= 0.5


def test_forecast_beats_prior_year_daily_mean_baseline(spark, large_data):
    forecast = queries.intake_forecast(spark, large_data).collect()
    intakes_sql = f"""
        SELECT province, date_trunc('month', found_on)::DATE
        FROM ({statement("parsed_notices")}) JOIN jurisdictions USING (orgnm) WHERE found_on IS NOT NULL
    """
    intakes = fetch_rows(intakes_sql, large_data)
    monthly_counts = Counter(intakes)
    prior_year_counts = Counter(
        province for province, month in intakes if month.year == 2024
    )
    assert len(forecast) == 12 * len(prior_year_counts)
    assert all(row.actual_cases == monthly_counts[row[:2]] for row in forecast)
    actual, predicted = np.array([row[2:] for row in forecast]).T
    baseline = [
        prior_year_counts[row.province]
        / 366
        * pd.Timestamp(row.month_start).days_in_month
        for row in forecast
    ]
    error_ratio = np.abs(actual - predicted).sum() / np.abs(actual - baseline).sum()
    assert error_ratio <= 0.7


def test_forecast_year_does_not_leak_into_training(spark, awkward_data):
    notices_df, *lookup_dfs = read_tables(
        spark, awkward_data, "notices", "jurisdictions", "holiday_periods"
    )
    with_holdout, without_holdout = (
        values(
            forecast_intake(df, *lookup_dfs),
            "province",
            "month_start",
            "forecast_cases",
        )
        for df in (notices_df, notices_df.filter("happendt < '2025'"))
    )
    assert with_holdout and all(0 <= cases < math.inf for *_, cases in with_holdout)
    assert_same_rows(with_holdout, without_holdout)


def test_intake_spike_and_mistyped_year_do_not_distort_other_months(spark):
    dates = (
        [f"{day:%Y%m%d}" for day in pd.date_range("2024-01-01", "2024-12-31")]
        + ["20240301"] * 500
        + ["20140601"]
    )
    notices_df = table(spark, "notices", [notice(happendt=day) for day in dates])
    jurisdictions_df = table(
        spark, "jurisdictions", [{"orgnm": "가도 나시", "province": "가도"}]
    )
    forecast = forecast_intake(
        notices_df, jurisdictions_df, table(spark, "holiday_periods", [])
    ).collect()
    other_months = [
        row.forecast_cases for row in forecast if row.month_start.month != 3
    ]
    assert other_months == pytest.approx([30.5] * 11, rel=0.2)


@pytest.mark.parametrize("quiet", [0, 27, 29])
def test_forecast_captures_seasonal_low_intake_month(spark, quiet):
    months = [(year, month) for year in (2023, 2024) for month in range(1, 13)]
    dates = [
        f"{year}{month:02}{n % 28 + 1:02}"
        for year, month in months
        for n in range(quiet if month == 2 else 280)
    ]
    notices_df = table(spark, "notices", [notice(happendt=day) for day in dates])
    jurisdictions_df = table(
        spark, "jurisdictions", [{"orgnm": "가도 나시", "province": "가도"}]
    )
    forecast_df = forecast_intake(
        notices_df, jurisdictions_df, table(spark, "holiday_periods", [])
    )
    expected = [280, quiet, *[280] * 10]
    assert [
        cases for _, cases in values(forecast_df, "month_start", "forecast_cases")
    ] == pytest.approx(expected, abs=5)


def test_token_model_learns_from_single_occurrence_token(spark, tmp_path):
    rows = [(["common"], 0.0)] * 50 + [(["common", "rare"], 10.0)]
    train_df = literal_table(spark, rows, "tokens array<string>, label double")
    model_path = f"{tmp_path}/model"
    TokenModel(LinearRegression, penalty=0.01, hash_width=64).fit(train_df, model_path)
    assert apply_stored_model(train_df, model_path).filter(
        "label > 0"
    ).first().prediction == pytest.approx(10, abs=0.5)


def test_segments_explain_most_variance_between_shelters(spark, data):
    shelters_pdf = queries.shelter_segments(spark, data).toPandas()
    features = shelters_pdf.filter(like="_rate")
    within_cluster_sse = (
        ((features - features.groupby(shelters_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    error_ratio = (
        within_cluster_sse / ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert set(shelters_pdf.segment) == {1, 2, 3, 4}
    assert error_ratio <= 0.4


def test_identical_shelters_share_segment_in_small_dataset(spark):
    state_by_shelter = {
        "01": "종료(입양)",
        "02": "종료(입양)",
        "03": None,
        None: "종료(반환)",
    }
    rows = [
        notice(careregno=shelter, processstate=state)
        for shelter, state in state_by_shelter.items()
    ] * 20
    segments_df = segment_shelters(
        table(spark, "notices", [*rows, notice(careregno="tiny")])
    )
    assert values(segments_df, "careregno", "segment") == [
        ("01", 1),
        ("02", 1),
        ("03", 2),
    ]


@pytest.mark.parametrize(
    ("model", "hidden", "prediction", "is_valid"),
    [
        (
            outcomes.adoption_chances,
            "processstate",
            "adoption_chance",
            lambda probability: 0 <= probability <= 1,
        ),
        (outcomes.outcomes_from_remarks, "processstate", "predicted_outcome", bool),
        (
            lambda notices_df, _: estimate_weights(notices_df),
            "weight",
            "estimated_kg",
            lambda kg: 0 < kg < math.inf,
        ),
    ],
    ids=["adoption", "remarks", "weight"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, model, hidden, prediction, is_valid
):
    def predict_with_label(state: str, weight: str):
        label = {"processstate": state, "weight": weight}[hidden]
        rows = [
            row | {"desertionno": str(i)}
            for i, row in enumerate(generate_edge_case_tables()["notices"])
        ]
        rows = [
            row | {hidden: label} if (row["happendt"] or "") >= "2025" else row
            for row in rows
        ]
        return values(
            model(table(spark, "notices", rows), f"{tmp_path}/{weight}"),
            "desertionno",
            prediction,
        )

    predictions = predict_with_label("종료(입양)", "1")
    assert predictions and all(is_valid(value) for _, value in predictions)
    assert_same_rows(predict_with_label("종료(안락사)", "50"), predictions)


def test_later_versions_do_not_change_predicted_stay(spark, tmp_path):
    messages = [update(0, "open", "2025-01-01"), update(1, "closed", "2025-01-01")]
    messages.append(
        update(2, "closed", "2025-06-01", processstate="종료", kindnm="푸들")
    )
    for i in range(3, 15):
        breed, closed_on = [("푸들", "2024-03-03"), ("믹스견", "2024-03-30")][i % 2]
        messages.append(update(i, str(i), "2024-03-01", kindnm=breed))
        messages.append(update(i + 100, str(i), closed_on, processstate="종료"))
    closed_row, open_row = values(
        outcomes.predict_stay_days(
            table(spark, "notice_updates", messages), f"{tmp_path}/model"
        )
    )
    assert (closed_row[1], open_row[1]) == (151, None)
    assert 2 < closed_row[2] == open_row[2] < 29


@pytest.mark.parametrize(
    "earlier_states", [[], ["종료(반환)"]], ids=["nothing", "no adoption"]
)
def test_adoption_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, earlier_states
):
    rows = [
        notice("new", happendt="20250101"),
        *(notice("old", processstate=state) for state in earlier_states),
    ]
    [(_, _, probability)] = values(
        outcomes.adoption_chances(table(spark, "notices", rows), f"{tmp_path}/model")
    )
    assert 0 <= probability <= 0.5
    assert (
        json.loads((tmp_path / "model" / "quality.json").read_text())["closed_cases"]
        == 0
    )


def test_penalized_log_likelihood_gradient_is_zero_at_fitted_odds_ratios(
    spark, awkward_data
):
    indicators_sql = f"""
        SELECT is_adopted, true, upkindnm = '고양이', upkindnm = '기타축종', kindnm LIKE '%믹스%', age_group ^@ 'Baby',
            age_group ^@ 'Senior', age_group = 'Unknown', sexcd = 'F', neuteryn = 'Y'
        FROM ({statement("cases")}) WHERE is_closed
    """
    cases = np.array(
        [
            [bool(value) for value in row]
            for row in fetch_rows(indicators_sql, awkward_data)
        ],
        dtype=float,
    )
    labels, design_matrix = cases[:, 0], cases[:, 1:]
    fitted_rows = queries.adoption_odds_ratios(spark, awkward_data).collect()
    coefficients = np.log([row.odds_ratio for row in fitted_rows])
    gradient = design_matrix.T @ (
        labels - 1 / (1 + np.exp(-design_matrix @ coefficients))
    ) - np.append(0, coefficients[1:])
    assert np.abs(gradient).max() < 1e-8
    assert [row.total_cases for row in fitted_rows] == design_matrix.sum(
        axis=0
    ).tolist()


def test_fit_prior_maximizes_marginal_likelihood(spark):
    rng = Random(4)
    sizes = [rng.choice([1, 3, 30, 400, 10**6]) for _ in range(60)]
    shelters = [(size, round(size * rng.betavariate(3, 7))) for size in sizes]

    def log_likelihood(alpha: float, beta: float) -> float:
        def log_beta(a: float, b: float) -> float:
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        return sum(
            log_beta(alpha + adopted, beta + size - adopted) - log_beta(alpha, beta)
            for size, adopted in shelters
        )

    alpha, beta = fit_prior(
        literal_table(spark, shelters, "total_cases bigint, adopted bigint")
    )
    factors = [0.01, 0.5, 0.999, 1, 1.001, 2, 100]
    assert max(
        log_likelihood(alpha * f, beta * g) for f in factors for g in factors
    ) == log_likelihood(alpha, beta)


@pytest.mark.parametrize(
    "shelters", [[(10, 3), (20, 6)], [(5, 5), (5, 0)], [(1, 1), (1, 0)], [(9, 0)]]
)
def test_fit_prior_returns_none_for_identical_or_extreme_rates(spark, shelters):
    assert (
        fit_prior(literal_table(spark, shelters, "total_cases bigint, adopted bigint"))
        is None
    )


def test_smoothed_rates_lie_between_observed_rate_and_prior_mean(spark, small_data):
    for row in queries.smoothed_shelter_rates(spark, small_data).collect():
        bounds = [
            100 * row.adopted / row.total_cases,
            100 * row.prior_alpha / (row.prior_alpha + row.prior_beta),
        ]
        assert min(bounds) <= row.smoothed_rate <= max(bounds)
