"""Infer a provider's specialty from their billed procedures using naive Bayes.

The model is a sparse table of counts, so it scales to any number of specialties and procedures and
is never collected to the driver.

Common procedures are billed in every specialty, so there are roughly doctors times specialties
scores. To avoid shuffling them, doctors are hash-partitioned into tiles of bounded size, each tile
is joined to the counts for its procedures, and each task emits only the top prediction per doctor.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.functions.text import normalize_text
from remitscope.learning.features import add_holdout_flag
from remitscope.operators.joins import many_to_many_join
from remitscope.session import add_package_to_worker_path
from remitscope.sources.scratch import (
    materialize,
    materialize_with_metrics,
    collect_metrics,
)

_SMOOTHING = 0.05
_BILLINGS_PER_TILE = 1_000_000
_MAX_TERMS_PER_BATCH = 1 << 16


def infer_specialty(claims: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return ``doctor_id, held_out, specialty, predicted_specialty`` for every billing doctor.

    Candidates are the specialties that bill any of the doctor's procedures, with ties broken by
    ascending name. If there are no candidates, fall back to the most common specialty.
    """
    specialty = F.nullif(normalize_text("specialty"), F.lit("")).alias("specialty")
    # Wrap in a struct so that collect_set keeps null specialties.
    stated_specialties = doctors.groupBy("doctor_id").agg(
        F.collect_set(F.struct(specialty))["specialty"].alias("stated")
    )
    examples = claims.select("doctor_id", "procedure_id").dropna().groupBy("doctor_id")
    examples = examples.agg(F.collect_set("procedure_id").alias("procedures"))
    examples = add_holdout_flag(
        examples.join(stated_specialties, "doctor_id"), "doctor_id"
    )
    examples = materialize(examples, free_shuffles=True)
    train_df = examples.withColumn("specialty", F.explode("stated"))
    train_df = train_df.filter("NOT held_out AND specialty IS NOT NULL")
    specialty_counts = materialize(
        train_df.groupBy("specialty").agg(
            F.count("*").alias("doctors"), F.sum(F.size("procedures")).alias("billings")
        )
    )

    majority_class = specialty_counts.agg(
        F.min(F.struct(-F.col("doctors"), "specialty"))["specialty"]
    )
    return _add_most_likely_specialty(examples, train_df, specialty_counts).select(
        "doctor_id",
        "held_out",
        F.explode("stated").alias("specialty"),
        F.coalesce("likeliest", majority_class.scalar()).alias("predicted_specialty"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of held-out doctors whose stated specialty matches the prediction."""
    return predictions.filter("held_out AND specialty IS NOT NULL").selectExpr(
        "count(*) AS held_out_doctors",
        "avg(int(specialty <=> predicted_specialty)) AS accuracy",
    )


def _add_most_likely_specialty(
    examples: DataFrame, train_df: DataFrame, specialty_counts: DataFrame
) -> DataFrame:
    """Replace ``procedures`` with the ``likeliest`` specialty, or null if all are unseen."""
    spark = examples.sparkSession
    procedure_id = F.explode("procedures").alias("procedure_id")
    counts, metrics = materialize_with_metrics(
        train_df.select(procedure_id, "specialty")
        .groupBy("procedure_id", "specialty")
        .count(),
        rows=F.count("*"),
        procedures=F.count_distinct("procedure_id"),
    )
    unseen_log_prob = F.log(
        _SMOOTHING / (F.col("billings") + _SMOOTHING * metrics["procedures"])
    )
    terms = counts.join(specialty_counts, "specialty").select(
        "procedure_id",
        "specialty",
        F.log("doctors").alias("prior"),
        unseen_log_prob.alias("unbilled"),
        F.log1p(F.col("count") / _SMOOTHING).alias("evidence"),
    )

    n_billings = collect_metrics(
        examples, billings=F.zeroifnull(F.sum(F.size("procedures")))
    )["billings"]
    n_tiles = max(
        math.ceil(n_billings / _BILLINGS_PER_TILE),
        spark.sparkContext.defaultParallelism,
    )
    tile_id = F.pmod(F.xxhash64("doctor_id"), F.lit(n_tiles))
    tile_procedures = examples.select(
        tile_id.alias("for_tile"), procedure_id
    ).distinct()
    tile_models = many_to_many_join(
        tile_procedures, terms, ["procedure_id"], metrics["rows"] * len(terms.columns)
    )
    tile_doctors = examples.withColumn("tile", tile_id)

    # An explicit partition count stops AQE from coalescing tiles that are small but expensive.
    n_partitions = max(n_tiles, int(spark.conf.get("spark.sql.shuffle.partitions")))
    output_template = examples.drop("procedures").withColumn(
        "likeliest", F.lit(None).cast("string")
    )
    add_package_to_worker_path(spark)
    return (
        tile_doctors.repartition(n_partitions, "tile")
        .groupBy("tile")
        .cogroup(tile_models.repartition(n_partitions, "for_tile").groupBy("for_tile"))
        .applyInArrow(
            lambda doctors, model: _predict_tile(doctors, model), output_template.schema
        )
    )


def _predict_tile(doctors: pa.Table, model: pa.Table) -> pa.Table:
    """Predict the specialty with the highest log posterior for each doctor in a tile.

    Each specialty is first scored as if it billed none of the doctor's procedures, then evidence is
    added for those it does bill. Procedures absent from the training data are ignored.
    """
    model = model.sort_by("procedure_id")
    classes = (
        model.group_by(["specialty", "prior", "unbilled"])
        .aggregate([])
        .sort_by("specialty")
    )
    log_prior = classes["prior"].to_numpy()
    unseen_log_prob = classes["unbilled"].to_numpy()
    term_class = pc.index_in(model["specialty"], classes["specialty"]).to_numpy()
    term_evidence = model["evidence"].to_numpy()
    procedure_ids, term_starts, n_terms = np.unique(
        model["procedure_id"].to_numpy(), return_index=True, return_counts=True
    )

    procedure_idx = pc.index_in(
        pc.list_flatten(doctors["procedures"]), pa.array(procedure_ids)
    )
    doctor_idx = (
        pc.list_parent_indices(doctors["procedures"])
        .filter(procedure_idx.is_valid())
        .to_numpy()
    )
    procedure_idx = procedure_idx.drop_null().to_numpy()
    n_known = np.bincount(doctor_idx)

    best_class = np.full(len(doctors), -1)
    for batch in _batch_by_doctor(doctor_idx, n_terms[procedure_idx]):
        first_doctor = doctor_idx[batch.start]
        lengths = n_terms[procedure_idx[batch]]
        term_idx = np.repeat(
            term_starts[procedure_idx[batch]] - (np.cumsum(lengths) - lengths), lengths
        )
        term_idx += np.arange(len(term_idx))
        cells = np.repeat(
            (doctor_idx[batch] - first_doctor) * len(classes), lengths
        ) + term_class.take(term_idx)
        cells, evidence = _sum_by_cell(cells, term_evidence.take(term_idx))
        cell_doctor, cell_class = np.divmod(cells, len(classes))
        cell_doctor += first_doctor
        # Round so that floating-point summation order does not affect tie-breaking.
        scores = np.rint(
            (
                log_prior[cell_class]
                + n_known[cell_doctor] * unseen_log_prob[cell_class]
                + evidence
            )
            * 1e9
        )
        argmax_idx = _argmax_per_run(scores, _run_starts(cell_doctor))
        best_class[cell_doctor[argmax_idx]] = cell_class[argmax_idx]
    predictions = classes["specialty"].take(pa.array(best_class, mask=best_class < 0))
    return doctors.drop_columns(["procedures", "tile"]).append_column(
        "likeliest", predictions
    )


def _batch_by_doctor(doctor_idx: np.ndarray, n_terms: np.ndarray) -> list[slice]:
    """Slice doctor-procedure pairs into batches of bounded term count, never splitting a doctor."""
    starts = _run_starts(doctor_idx)
    batch_ids = (np.cumsum(n_terms) - n_terms)[starts] // _MAX_TERMS_PER_BATCH
    return [
        slice(*bounds)
        for bounds in pairwise([*starts[_run_starts(batch_ids)], len(doctor_idx)])
    ]


def _sum_by_cell(
    cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct ``cells`` and per-cell sums of ``values``, which must be positive."""
    if cells.max() < 8 * len(
        cells
    ):  # Dense enough to use bincount directly and avoid a sort.
        sums = np.bincount(cells, values)
        unique_cells = np.flatnonzero(sums > 0)
        return unique_cells, sums[unique_cells]
    unique_cells, inverse_idx = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse_idx, values)


def _argmax_per_run(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each run, where runs begin at ``starts``."""
    run_max = np.maximum.reduceat(values, starts).repeat(
        np.diff(starts, append=len(values))
    )
    max_idx = np.flatnonzero(values == run_max)
    return max_idx[np.searchsorted(max_idx, starts)]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))
