"""Test model quality on held-out rows, the reported metrics, and the absence of label leakage."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitscope.learning import payments, specialties
from remitscope.operators import joins
from remitscope.queries import learning
from remitscope.queries.sql import statement
from remitscope.sources.tables import Tables
from tests.building import claims, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql, fetch_sql_rows


def with_baseline(predictions, folder, key_col, label_col):
    """Convert predictions to pandas and add the mean training label per key as ``baseline``."""
    keys = run_sql(folder, f"SELECT claim_id, {key_col} FROM stored_claims").to_pandas()
    pdf = predictions.toPandas().merge(keys)
    training = pdf[~pdf.held_out]
    means = pdf[key_col].map(training.groupby(key_col)[label_col].mean())
    return pdf.assign(baseline=means.fillna(training[label_col].mean()))


def area_under_roc(scores, is_positive):
    n = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n * (n + 1) / 2) / (
        n * (~is_positive).sum()
    )


def test_every_eligible_claim_is_scored(spark, any_folder):
    for query, eligible_sql in {
        learning.predict_collection_rate: f"""
            SELECT claim_id, claim_id % 5 = 0, collection_rate
            FROM {statement("shared/valid_claims")} WHERE billed_amount > 0 AND paid_amount >= 0""",
        learning.predict_zero_paid: """
            SELECT claim_id, claim_id % 5 = 0, paid_amount = 0
            FROM stored_claims WHERE paid_amount IS NOT NULL""",
    }.items():
        actual = collect_rows(query(spark, any_folder))
        assert_same_rows(
            [row[:3] for row in actual], fetch_sql_rows(any_folder, eligible_sql)
        )
        assert all(0 <= score <= 1 for *_, score in actual)


def test_collection_rate_model_beats_department_mean_baseline(
    spark, sample_folder, warehouse
):
    predictions = learning.predict_collection_rate(
        spark, sample_folder, warehouse.location
    )
    pdf = with_baseline(predictions, sample_folder, "department_id", "actual_rate")
    holdout = pdf[pdf.held_out]
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((holdout[name] - holdout.actual_rate) ** 2))
        for name in ("predicted_rate", "baseline")
    )
    assert model_rmse < baseline_rmse
    reported = collect_rows(warehouse.read("expected_rates_quality"))
    assert_same_rows(reported, [(len(holdout), model_rmse, baseline_rmse)])


def test_denial_risk_auc_and_calibration(spark, sample_folder, warehouse):
    predictions = learning.predict_zero_paid(spark, sample_folder, warehouse.location)
    pdf = with_baseline(predictions, sample_folder, "procedure_id", "zero_paid")
    holdout = pdf[pdf.held_out]
    model_auc, baseline_auc = (
        area_under_roc(holdout[name], holdout.zero_paid)
        for name in ("risk", "baseline")
    )
    assert model_auc >= baseline_auc - 0.05
    assert holdout.risk.mean() == pytest.approx(
        pdf[~pdf.held_out].zero_paid.mean(), abs=0.02
    )
    assert_same_rows(
        collect_rows(warehouse.read("denial_risks_quality")),
        [("model", len(holdout), model_auc), ("baseline", len(holdout), baseline_auc)],
    )


def test_infer_specialty_holdout_accuracy(spark, sample_folder, warehouse):
    pdf = learning.infer_specialty(spark, sample_folder, warehouse.location).toPandas()
    holdout = pdf[pdf.held_out].dropna(subset="specialty")
    accuracy = (holdout.specialty == holdout.predicted_specialty).mean()
    assert accuracy >= 0.5
    reported = collect_rows(warehouse.read("inferred_specialties_quality"))
    assert_same_rows(reported, [(len(holdout), accuracy)])


def test_infer_specialty_keeps_all_procedures_with_many_classes(spark):
    doctors = spark.range(20_000).selectExpr(
        "id AS doctor_id", "string(id div 5) AS specialty"
    )
    fact = doctors.selectExpr("doctor_id", "doctor_id div 5 AS procedure_id")
    assert collect_rows(
        specialties.accuracy(specialties.infer_specialty(fact, doctors))
    ) == [(4_000, 1)]


def test_infer_specialty_handles_model_too_large_to_broadcast(spark, monkeypatch):
    doctors = spark.range(1_500).selectExpr(
        "id AS doctor_id", "string(id div 50) AS specialty"
    )
    # Procedure -1 is billed in every specialty.
    fact = doctors.selectExpr(
        "doctor_id", "explode(array(-1, doctor_id div 50)) AS procedure_id"
    )
    monkeypatch.setattr(joins, "_MAX_BROADCAST_VALUES", 0)
    assert collect_rows(
        specialties.accuracy(specialties.infer_specialty(fact, doctors))
    ) == [(300, 1)]


def count_shuffle_rows_written(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffle_rows_written(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffle_rows_written(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffle_rows_written(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_shared_procedure_does_not_shuffle_every_doctor_specialty_pair(spark):
    doctors = spark.range(20_000).selectExpr(
        "id AS doctor_id", "string(id div 200) AS specialty"
    )
    fact = doctors.selectExpr(
        "doctor_id", "explode(array(-1, doctor_id div 200)) AS procedure_id"
    )
    predictions = specialties.infer_specialty(fact, doctors)
    assert (
        sum(row.specialty == row.predicted_specialty for row in predictions.collect())
        == 20_000
    )
    assert (
        0
        < count_shuffle_rows_written(predictions._jdf.queryExecution().executedPlan())
        < 5 * 20_000
    )


@pytest.mark.parametrize("n_specialties, n_procedures", [(40, 60), (1_500, 9_000)])
def test_infer_specialty_matches_reference_naive_bayes(
    spark, n_specialties, n_procedures
):
    doctors = spark.range(3_000).selectExpr(
        "id % 2990 AS doctor_id",
        f"string(nullif(pmod(hash(id), {n_specialties}), 0)) AS specialty",
    )
    fact = spark.range(24_000).selectExpr(
        "pmod(xxhash64(id), 3100) AS doctor_id",
        f"pmod(hash(id), {n_procedures}) AS procedure_id",
    )
    doctor_procedures, feature_counts = {}, {}
    for doctor, procedure in collect_rows(fact):
        doctor_procedures.setdefault(doctor, set()).add(procedure)
    doctor_labels = {
        (doctor, label)
        for doctor, label in collect_rows(doctors)
        if doctor in doctor_procedures
    }
    training = [
        (doctor, label) for doctor, label in doctor_labels if doctor % 5 and label
    ]
    class_counts = Counter(label for _, label in training)
    feature_totals = Counter()
    for doctor, label in training:
        feature_totals[label] += len(doctor_procedures[doctor])
        for procedure in doctor_procedures[doctor]:
            feature_counts.setdefault(procedure, Counter())[label] += 1

    def predict(doctor):
        known_counts = [
            feature_counts[procedure]
            for procedure in doctor_procedures[doctor]
            if procedure in feature_counts
        ]

        def score(label):
            total = feature_totals[label] + 0.05 * len(feature_counts)
            log_likelihoods = [
                math.log((counts[label] + 0.05) / total) for counts in known_counts
            ]
            return round(math.log(class_counts[label]) + math.fsum(log_likelihoods), 9)

        return max(sorted(set().union(*known_counts) or class_counts), key=score)

    expected = [
        (doctor, doctor % 5 == 0, label, predict(doctor))
        for doctor, label in doctor_labels
    ]
    assert_same_rows(collect_rows(specialties.infer_specialty(fact, doctors)), expected)


def test_every_billing_doctor_gets_a_specialty_seen_in_training(spark, any_folder):
    actual = collect_rows(learning.infer_specialty(spark, any_folder))
    billing_doctors_sql = """
        SELECT doctor_id, doctor_id % 5 = 0, nullif(lower(trim(specialty, ' ')), '')
        FROM stored_doctors
        WHERE doctor_id IN (SELECT doctor_id FROM stored_claims WHERE procedure_id IS NOT NULL)"""
    assert_same_rows(
        [row[:3] for row in actual], fetch_sql_rows(any_folder, billing_doctors_sql)
    )
    training_labels = {
        label for _, held_out, label, _ in actual if label and not held_out
    }
    assert {predicted for *_, predicted in actual} <= training_labels


def test_holdout_labels_do_not_leak_into_training(spark, dirty_folder):
    tables = Tables(spark, dirty_folder)
    fact, doctors = tables.claims, tables.doctors
    masked_paid_sql = "if(claim_id % 5 = 0 AND paid_amount BETWEEN 0 AND billed_amount, 0, paid_amount)"
    masked_fact = fact.withColumn("paid_amount", F.expr(masked_paid_sql))
    masked_doctors = doctors.withColumn(
        "specialty", F.expr("if(doctor_id % 5 = 0, 'x', specialty)")
    )

    def assert_same_scores(left, right, *columns):
        assert dict(collect_rows(left, *columns)) == pytest.approx(
            dict(collect_rows(right, *columns))
        )

    assert_same_scores(
        payments.predict_collection_rate(fact, doctors),
        payments.predict_collection_rate(masked_fact, doctors),
        "claim_id",
        "predicted_rate",
    )
    assert_same_scores(
        payments.predict_zero_paid(fact),
        payments.predict_zero_paid(masked_fact),
        "claim_id",
        "risk",
    )
    assert_same_scores(
        specialties.infer_specialty(fact, doctors),
        specialties.infer_specialty(fact.drop("department_id"), masked_doctors),
        "doctor_id",
        "predicted_specialty",
    )


@pytest.mark.parametrize("ids", [[5], [1], [1, 2, 5]], ids=str)
def test_models_handle_minimal_data(spark, tmp_path, ids):
    folder = write_tables(
        tmp_path,
        fact_claims=claims(
            *[{"claim_id": n, "doctor_id": n, "paid_amount": n - 1} for n in ids]
        ),
        dim_doctors=[{"doctor_id": n, "specialty": "Urology"} for n in ids],
    )
    for query in (learning.predict_collection_rate, learning.predict_zero_paid):
        assert [0 <= row[3] <= 1 for row in collect_rows(query(spark, folder))] == [
            True
        ] * len(ids)
    inferred = set(
        collect_rows(learning.infer_specialty(spark, folder), "predicted_specialty")
    )
    assert inferred == {(None if ids == [5] else "urology",)}
    for query in (learning.provider_segments, learning.provider_anomaly_scores):
        assert len(collect_rows(query(spark, folder).dropna())) == len(ids)


def test_provider_segment_features_match_sql(spark, any_folder):
    profiles_sql = f"""
        SELECT doctor_id, count(*), sum(total_services)::BIGINT, sum(billed),
               sum(paid) / sum(billed), avg((place_of_service IS NOT DISTINCT FROM 'F')::INTEGER)
        FROM {statement("shared/claims")}
        WHERE valid AND doctor_id IS NOT NULL
          AND billed_amount > 0 AND total_services > 0 AND paid_amount >= 0
        GROUP BY doctor_id"""
    actual = learning.provider_segments(spark, any_folder).drop("segment")
    assert_same_rows(collect_rows(actual), fetch_sql_rows(any_folder, profiles_sql))


def test_provider_segments_are_compact_and_non_empty(spark, sample_folder):
    pdf = learning.provider_segments(spark, sample_folder).toPandas()
    log_totals = np.log(pdf[["claims", "services", "total_billed"]].astype(float))
    features = np.column_stack([log_totals, pdf.collection_rate, pdf.facility_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(8))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == pdf.segment).mean() >= 0.9
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= (features**2).sum() / 2


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng = random.Random(0)
    anomalies = {1: {"billed_amount": 3_000}, 2: {"total_services": 900}}
    rows = [
        {
            "doctor_id": doctor,
            "procedure_id": procedure + (100 if doctor == 3 else 0),
            "total_services": rng.randint(15, 25),
            "billed_amount": rng.randint(90, 110),
        }
        | anomalies.get(doctor, {})
        for doctor in range(1, 61)
        for procedure in rng.sample(range(6), 4)
    ]
    doctors = [
        {"doctor_id": n, "specialty": "Urology" if n < 40 else None}
        for n in range(1, 61)
    ]
    folder = write_tables(tmp_path, fact_claims=claims(*rows), dim_doctors=doctors)
    scores = learning.provider_anomaly_scores(spark, folder)
    assert scores.count() == 60
    top_ranked = collect_rows(scores.where("priority <= 3"), "doctor_id", "main_signal")
    assert dict(top_ranked) == {1: "charge", 2: "volume", 3: "mix"}


def test_anomaly_scores_are_finite(spark, any_folder):
    pdf = learning.provider_anomaly_scores(spark, any_folder).toPandas()
    assert pdf.doctor_id.is_unique and np.isfinite(pdf.filter(like="score")).all(
        axis=None
    )
    assert (pdf.priority == pdf.anomaly_score.rank(method="min", ascending=False)).all()
