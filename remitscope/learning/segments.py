"""Cluster providers into peer segments by size, collection rate and facility share."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.functions.claims import total_amount, is_valid
from remitscope.functions.money import dollar_sum, safe_ratio
from remitscope.sources.scratch import materialize


def build_provider_profiles(claims: DataFrame) -> DataFrame:
    """Aggregate valid claims into each provider's size, collection rate and facility share."""
    valid_claims = claims.filter(is_valid()).filter(
        "doctor_id IS NOT NULL AND billed_amount > 0 AND total_services > 0 AND paid_amount >= 0"
    )
    total_billed = dollar_sum(total_amount("billed_amount"))
    return valid_claims.groupBy("doctor_id").agg(
        F.count("*").alias("claims"),
        F.sum("total_services").alias("services"),
        total_billed.alias("total_billed"),
        safe_ratio(F.sum(total_amount("paid_amount")), total_billed).alias(
            "collection_rate"
        ),
        F.expr("count_if(place_of_service = 'F') / count(*) AS facility_share"),
    )


def segment_providers(
    claims: DataFrame, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return provider profiles with a ``segment`` assigned by k-means.

    Size features are log-transformed, and all features are standardized before clustering.
    """
    profiles = materialize(build_provider_profiles(claims))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    feature_array = F.expr(
        "array(ln(claims), ln(services), ln(total_billed), collection_rate, facility_share)"
    )
    features_df = profiles.withColumn("point", array_to_vector(feature_array))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    # The default block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=n_segments, seed=seed, tol=0.02, solver="row", predictionCol="segment"
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(features_df)
    return model.transform(features_df).select(*profiles.columns, "segment")
