"""Tests for model accuracy on holdout months and for target leakage."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from clinicmart.functions.dates import date_to_month_index
from clinicmart.periods import HOLDOUT_START
from clinicmart.plans.models import queries
from clinicmart.plans.models.ad_response import model_spend_response
from clinicmart.plans.models.clusters import cluster_patients
from clinicmart.plans.models.demand import forecast_demand
from clinicmart.plans.models.logistic import LogisticModel
from clinicmart.plans.models.no_shows import run_no_show_model
from clinicmart.plans.models.recommendations import run_recommender
from clinicmart.plans.models.returns import predict_returns, run_return_model
from clinicmart.runtime.literals import create_literal_table
from clinicmart.sources.tables import read_table, read_tables
from clinicmart.sqltext import load_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group_rows,
    make_table,
    open_duckdb,
    collect_tuples,
)

DATED_VISITS = f"({load_sql('distinct_visits')}) WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL"


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()[labels]
    num_positives = labels.sum()
    return (
        (ranks.sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def test_no_show_model_is_accurate_without_leakage(spark, data_dir, tmp_path):
    appointments_df = read_table(spark, data_dir, "appointments")
    result = run_no_show_model(appointments_df, HOLDOUT_START, str(tmp_path / "model"))
    risk_df = result.tables["no_show_risk"]
    labels_sql = "SELECT row_ord, CASE no_show WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label FROM appointments"
    assert_matches_sql(
        risk_df.drop("risk"),
        f"{labels_sql} WHERE appointment_day >= '2024-07-01'",
        data_dir,
    )
    labelled_pdf = risk_df.toPandas().dropna(subset="label")
    auc = roc_auc(labelled_pdf.label == 1, labelled_pdf.risk)
    assert auc > 0.65
    assert labelled_pdf.risk.mean() == pytest.approx(
        labelled_pdf.label.mean(), abs=0.03
    )
    assert result.reports["quality"].first().roc_auc == pytest.approx(auc, abs=0.001)

    is_holdout = col("appointment_day").cast("date") >= HOLDOUT_START
    outcomes = {
        "no_show": "Yes",
        "revenue_usd": 0.0,
        "satisfaction_score": 1.0,
        "loaded_on": date(2020, 1, 1),
    }
    altered_df = appointments_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in outcomes.items()
        }
    )
    rerun_df = run_no_show_model(
        altered_df.repartition(3), HOLDOUT_START, str(tmp_path / "again")
    ).tables["no_show_risk"]
    assert_same_rows(
        collect_tuples(rerun_df.drop("label")), collect_tuples(risk_df.drop("label"))
    )


def test_return_model_is_accurate_without_leakage(spark, data_dir, tmp_path):
    visits_df, patients_df = read_tables(spark, data_dir, "visits", "patients")
    result = run_return_model(visits_df, patients_df, HOLDOUT_START, 6, str(tmp_path))
    predictions_df = result.tables["return_predictions"]
    expected_sql = f"""SELECT patient_id, count(*) FILTER (visit_date < '2024-07-01') AS past_visits,
                       (count(DISTINCT month(visit_date))
                           FILTER (visit_date BETWEEN '2024-07-01' AND '2024-12-31'))::INT AS active_months
                FROM {DATED_VISITS} GROUP BY patient_id HAVING past_visits > 0"""
    assert_matches_sql(
        predictions_df.select(predictions_df.columns[:3]), expected_sql, data_dir
    )
    pdf = predictions_df.toPandas()
    unexplained_variance = (
        (pdf.expected_months - pdf.active_months) ** 2
    ).mean() / pdf.active_months.var(ddof=0)
    assert roc_auc(pdf.active_months > 0, pdf.return_probability) > 0.92
    assert pdf.return_probability.mean() == pytest.approx(
        (pdf.active_months > 0).mean(), abs=0.03
    )
    assert unexplained_variance < 0.65
    assert result.reports["quality"].first().unexplained_variance == pytest.approx(
        unexplained_variance
    )

    no_holdout_df = predict_returns(
        visits_df.where(col("visit_date") < HOLDOUT_START),
        patients_df,
        HOLDOUT_START,
        6,
    )
    assert_same_rows(
        collect_tuples(no_holdout_df.drop("active_months")),
        collect_tuples(predictions_df.drop("active_months")),
    )


def test_single_class_model_predicts_smoothed_rate(spark):
    features = {"size": col("id")}
    model = LogisticModel.fit(spark.range(8), features, successes=lit(0))
    assert spark.range(1).select(model.chance(features)).first()[0] == pytest.approx(
        0.1
    )


def test_recommender_outperforms_popularity_baseline(spark, data_dir, tmp_path):
    visits_df, treatments_df = read_tables(spark, data_dir, "visits", "treatments")
    result = run_recommender(
        visits_df, treatments_df, HOLDOUT_START, str(tmp_path / "all")
    )
    rows = sorted(collect_tuples(result.tables["recommendations"]))
    recommendations = {
        patient: {row[2] for row in group}
        for patient, group in group_rows(rows, lambda row: row[0]).items()
    }
    histories = (
        open_duckdb(data_dir)
        .sql(
            """SELECT patient_id, list(DISTINCT treatment_id) FILTER (visit_date < '2024-07-01') AS had, list(treatment_id)
           FROM visits JOIN treatments USING (treatment_id)
           WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY patient_id HAVING len(had) > 0"""
        )
        .fetchall()
    )
    treatment_ids = [row.treatment_id for row in treatments_df.collect()]
    by_popularity = sorted(
        treatment_ids,
        key=lambda item: (-sum(item in seen for _, seen, _ in histories), item),
    )

    hits = baseline_hits = 0
    for patient, seen, all_items in histories:
        recommended = recommendations.get(patient, set())
        unseen = [item for item in by_popularity if item not in seen]
        assert recommended <= set(unseen) and len(recommended) == len(unseen[:3])
        hits += not recommended.isdisjoint(all_items)
        baseline_hits += not set(unseen[:3]).isdisjoint(all_items)
    report = result.reports["quality"].first()
    assert hits > 1.2 * baseline_hits
    assert report.hit_rate / report.popularity_hit_rate == pytest.approx(
        hits / baseline_hits
    )

    no_holdout_result = run_recommender(
        visits_df.where(col("visit_date") < HOLDOUT_START),
        treatments_df,
        HOLDOUT_START,
        str(tmp_path / "blind"),
    )
    assert sorted(collect_tuples(no_holdout_result.tables["recommendations"])) == rows


def test_demand_forecast_outperforms_prior_year_baseline(spark, data_dir):
    forecast_df = queries.clinic_demand_forecast(spark, data_dir)
    expected_sql = """SELECT clinic_id, printf('2024-%02d', m) AS yearmonth,
                       count(*) FILTER (year(appointment_day) = 2024 AND month(appointment_day) = m) AS actual,
                       count(*) FILTER (year(appointment_day) = 2023 AND month(appointment_day) = m) AS last_year
                FROM (SELECT clinic_id, unnest(range(7, 13)) AS m FROM clinics) LEFT JOIN appointments USING (clinic_id)
                GROUP BY clinic_id, m"""
    assert_matches_sql(forecast_df.drop("forecast"), expected_sql, data_dir)
    pdf = forecast_df.toPandas()
    assert (pdf.forecast - pdf.actual).abs().sum() < 0.8 * (
        pdf.last_year - pdf.actual
    ).abs().sum()

    appointments_df, clinics_df = read_tables(
        spark, data_dir, "appointments", "clinics"
    )
    train_df = appointments_df.where(
        col("appointment_day").cast("date") < HOLDOUT_START
    )
    assert_same_rows(
        collect_tuples(
            forecast_demand(train_df, clinics_df, HOLDOUT_START, 6).drop("actual")
        ),
        collect_tuples(forecast_df.drop("actual")),
    )
    assert (
        (pdf.forecast > 0) == pdf.clinic_id.isin(train_df.toPandas().clinic_id)
    ).all()


def test_clusters_are_compact_and_numbered_by_mean_spend(spark, data_dir):
    clusters_df = queries.patient_clusters(spark, data_dir)
    expected_sql = f"""SELECT patient_id, (max(max(visit_date)) OVER () - max(visit_date))::INT AS recency_days,
                         count(*) AS frequency, sum(amount)::DOUBLE AS monetary
                  FROM {DATED_VISITS} GROUP BY patient_id"""
    assert_matches_sql(clusters_df.drop("cluster"), expected_sql, data_dir)
    pdf = clusters_df.toPandas()
    features = np.column_stack(
        [
            pdf.recency_days,
            np.log1p(pdf.frequency),
            np.log1p(pdf.monetary.clip(lower=0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in (1, 2, 3, 4)
        ]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
        == pdf.cluster
    ).mean() > 0.99
    assert ((features - centroids[pdf.cluster - 1]) ** 2).sum() < 0.37 * (
        features**2
    ).sum()
    assert pdf.groupby("cluster").monetary.mean().is_monotonic_increasing


def test_shared_account_outlier_does_not_collapse_clusters(spark):
    visit = {"visit_date": date(2024, 1, 1)}
    visits = [
        visit
        | {"visit_id": f"v{n}", "patient_id": f"p{n}", "revenue_usd": 300 + n / 100}
        for n in range(300)
    ]
    visits += [
        visit | {"visit_id": f"g{n}", "patient_id": "guest", "revenue_usd": 300.0}
        for n in range(500)
    ]
    pdf = cluster_patients(make_table(spark, "visits", visits)).toPandas()
    log_spend = np.log1p(pdf.monetary)
    centroids = log_spend.groupby(pdf.cluster).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (
        np.abs(log_spend.to_numpy()[:, None] - centroids.to_numpy()).argmin(axis=1) + 1
        == pdf.cluster
    ).mean() >= 0.98


def test_identical_patients_form_single_cluster(spark):
    visits = [
        {"visit_id": name, "patient_id": name, "visit_date": date(2024, 1, 1)}
        for name in "abc"
    ]
    assert {
        row.cluster
        for row in cluster_patients(make_table(spark, "visits", visits)).collect()
    } == {1}


def test_ad_response_recovers_known_curves_and_reallocates_budget(spark):
    # Generate synthetic reports that follow the model exactly, given each channel's (carry-over, lift).
    true_params = {"lasting": (0.5, 0.4), "instant": (0.0, 0.2), "useless": (0.0, 0.0)}
    rng, reports = random.Random(3), []
    for channel, (carry_over, lift) in true_params.items():
        for campaign in range(10):
            spend = [rng.uniform(0, 2e6) for _ in range(36)]
            weights = [carry_over**lag for lag in range(4)]
            for month in range(36):
                lagged_spend = [
                    spend[month - lag if lag <= month else month]
                    for lag in range(len(weights))
                ]
                adstock = float(np.average(lagged_spend, weights=weights)) / 1e6
                new_patients = round(1e6 * (0.01 + lift * adstock / (adstock + 1)))
                reports.append(
                    (
                        channel,
                        campaign,
                        10**6,
                        date_to_month_index(date(2022, 1, 1)) + month,
                        spend[month],
                        new_patients,
                    )
                )
    months = range(
        date_to_month_index(date(2022, 1, 1)), date_to_month_index(date(2025, 1, 1))
    )
    reports += [
        ("erratic", 0, 10**6, month, rng.uniform(0, 2e6), rng.randrange(10**5))
        for month in months
    ]
    reports += [("late", 0, 10**6, months[-1], 5e5, 10**5)]
    schema = "channel string, campaign_id bigint, base_leads int, month int, ad_spend_usd double, new_patients bigint"
    by_channel = {
        row.channel: row
        for row in model_spend_response(
            create_literal_table(spark, reports, schema), HOLDOUT_START
        ).collect()
    }

    for channel in ("lasting", "instant"):
        assert by_channel[channel].carry_over == true_params[channel][0]
        assert by_channel[channel].half_saturation_spend == pytest.approx(60e6, rel=0.1)
        assert by_channel[channel].holdout_r2 > 0.99
    assert by_channel["useless"].proposed_spend == pytest.approx(
        0.5 * by_channel["useless"].current_spend
    )
    assert by_channel["lasting"].proposed_spend == pytest.approx(
        1.5 * by_channel["lasting"].current_spend
    )
    assert by_channel["erratic"].proposed_spend == pytest.approx(
        by_channel["erratic"].current_spend, rel=0.1
    )
    assert (
        by_channel["late"].carry_over,
        by_channel["late"].current_spend,
        by_channel["late"].proposed_spend,
    ) == (None, 5e5, 5e5)


def test_proposed_allocation_preserves_budget_without_reducing_new_patients(
    spark, any_dir
):
    pdf = queries.ad_spend_response(spark, any_dir).toPandas()
    assert pdf.proposed_spend.sum() == pytest.approx(pdf.current_spend.sum(), abs=0.1)
    assert pdf.proposed_new_patients.sum() >= pdf.current_new_patients.sum() - 1e-6


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("query", "column", "lowest", "highest"),
    [
        (queries.no_show_risk_model, "risk", 0, 1),
        (queries.patient_return_model, "expected_months", 0, 6),
        (queries.next_treatment_recommendations, "sort_pos", 1, 3),
        (queries.clinic_demand_forecast, "forecast", 0, math.inf),
        (queries.patient_clusters, "cluster", 1, 4),
    ],
)
def test_predictions_are_non_null_and_in_range_on_dirty_data(
    spark, awkward_dir, query, column, lowest, highest
):
    values = query(spark, awkward_dir).toPandas()[column]
    assert len(values) > 0 and values.between(lowest, highest).all()
