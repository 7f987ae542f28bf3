"""Predict each claim's collection rate and its risk of zero payment.

Both models are fitted on the training claims only. Each also outputs a ``baseline`` column, the
unsmoothed group mean that the model is evaluated against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.functions.claims import is_valid, claim_collection_rate
from remitscope.learning.features import add_holdout_flag, add_peer_sums, peer_mean
from remitscope.operators.running import log_bucket, add_running_totals
from remitscope.sources.scratch import materialize


def predict_collection_rate(claims: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return ``claim_id, held_out, actual_rate, predicted_rate, baseline`` per valid, billed claim.

    Payments follow a fee schedule, so the main feature is the mean peer payment for the procedure
    divided by the claim's billed amount. A linear regression combines it with the mean rates of the
    claim's peer groups.
    """
    valid_claims = claims.filter(
        is_valid() & F.expr("billed_amount > 0 AND paid_amount >= 0")
    )
    examples = add_holdout_flag(valid_claims, "claim_id").withColumns(
        {"label": claim_collection_rate(), "paid": F.col("paid_amount").cast("double")}
    )
    global_mean, labels_vary = _training_label_stats(examples)
    peer_groups = {
        "department": ["department_id"],
        "service": ["procedure_id", "place_of_service"],
        "doctor": ["doctor_id"],
    }
    attributes = {"doctor": doctors.select("doctor_id", "entity_type")}
    examples = add_peer_sums(examples, peer_groups, ["label", "paid"], attributes)

    department_rate = peer_mean("department", "label", global_mean, 2)
    service_rate = peer_mean("service", "label", department_rate, 2)
    doctor_lift = peer_mean("doctor", "label", department_rate, 2) - department_rate
    fee_schedule_rate = F.try_divide(
        "service_paid", F.expr("service_rows * double(billed_amount)")
    )
    service_weight = F.col("service_rows") / (F.col("service_rows") + 0.25)
    features = [
        service_weight * F.least(F.zeroifnull(fee_schedule_rate), F.lit(1.0)),
        (1 - service_weight) * department_rate,
        (1 - service_weight) * doctor_lift,
        service_rate,
        doctor_lift,
        _flag(F.col("place_of_service") == "F"),
        _flag(F.lower("entity_type") == "organization"),
    ]
    features_df = materialize(
        _build_feature_table(examples, features, _baseline("department", global_mean))
    )
    regressor = LinearRegression(regParam=1e-4, solver="normal")
    rate = (
        _fit_linear_predictor(regressor, features_df.filter("NOT held_out"))
        if labels_vary
        else F.lit(global_mean)
    )
    return features_df.select(
        "claim_id",
        "held_out",
        F.col("label").alias("actual_rate"),
        F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0)).alias("predicted_rate"),
        "baseline",
    )


def rate_errors(predictions: DataFrame) -> DataFrame:
    """Compute the holdout RMSE of the model and the department-mean baseline."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_claims",
        "sqrt(avg(pow(predicted_rate - actual_rate, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline - actual_rate, 2))) AS baseline_rmse",
    )


def predict_zero_paid(claims: DataFrame) -> DataFrame:
    """Return ``claim_id, held_out, zero_paid, risk, baseline`` per claim with a non-null payment.

    Denials are concentrated in certain procedures. A logistic regression calibrates the procedure's
    smoothed denial rate and adjusts it for the place of service.
    """
    examples = add_holdout_flag(claims.filter(F.isnotnull("paid_amount")), "claim_id")
    examples = examples.withColumn("label", _flag(F.col("paid_amount") == 0))
    global_mean, labels_vary = _training_label_stats(examples)
    examples = add_peer_sums(examples, {"procedure": ["procedure_id"]}, ["label"])

    denial_rate = peer_mean("procedure", "label", global_mean, 5)
    features = [
        F.zeroifnull(F.log(denial_rate)),
        denial_rate,
        _flag(F.col("place_of_service") == "F"),
    ]
    features_df = _build_feature_table(
        examples, features, _baseline("procedure", global_mean)
    )
    risk = F.lit(global_mean)
    if labels_vary:
        # Each procedure has at most four distinct examples, so train on weighted counts to avoid
        # scanning the claims on every iteration.
        train_df = materialize(
            features_df.filter("NOT held_out").groupBy("values", "label").count()
        )
        classifier = LogisticRegression(
            regParam=1e-4, maxIter=30, tol=1e-5, weightCol="count"
        )
        risk = 1 / (1 + F.exp(-_fit_linear_predictor(classifier, train_df)))
    return features_df.select(
        "claim_id",
        "held_out",
        (F.col("label") == 1).alias("zero_paid"),
        risk.alias("risk"),
        "baseline",
    )


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """Compute the exact holdout ROC AUC of the model and the procedure denial-rate baseline."""
    score_counts = (
        predictions.filter("held_out")
        .withColumnRenamed("risk", "model")
        .unpivot("zero_paid", ["model", "baseline"], "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            F.expr("count_if(zero_paid) AS denied"),
            F.expr("count_if(NOT zero_paid) AS paid"),
        )
    )
    bucket = log_bucket(F.col("score") * 1e6)
    cumulative_counts = add_running_totals(
        score_counts, ["scorer"], ["score"], bucket, {"paid_so_far": F.col("paid")}
    )
    # Each denied claim outranks the paid claims with a lower score; ties count as half.
    return cumulative_counts.groupBy("scorer").agg(
        F.expr("sum(denied + paid) AS held_out_claims"),
        F.expr(
            "try_divide(sum(denied * (paid_so_far - paid / 2)), double(sum(denied)) * sum(paid)) "
            "AS area_under_roc"
        ),
    )


def _training_label_stats(examples: DataFrame) -> tuple[float, bool]:
    """Return the mean training label (0 with no training rows) and whether the labels vary."""
    train_df = examples.filter("NOT held_out")
    label_mean, labels_vary = train_df.selectExpr(
        "avg(label)", "min(label) < max(label)"
    ).first()
    return label_mean or 0.0, bool(labels_vary)


def _flag(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def _baseline(group: str, global_mean: float) -> Column:
    return F.coalesce(
        F.try_divide(f"{group}_label", f"{group}_rows"), F.lit(global_mean)
    )


def _build_feature_table(
    examples: DataFrame, features: Sequence[Column], baseline: Column
) -> DataFrame:
    feature_array = F.array(*features).cast("array<double>").alias("values")
    return examples.select(
        "claim_id", "held_out", "label", feature_array, baseline.alias("baseline")
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression."""
    model = estimator.fit(train_df.withColumn("features", array_to_vector("values")))
    terms = [
        F.col("values")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))
