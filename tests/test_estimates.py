"""Test that sketches stay within error bounds and samples are exactly sized and unbiased."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from remitscope import schemas
from remitscope.plans.audit import audit_sample
from remitscope.queries import audit, markets
from remitscope.queries.sql import statement
from remitscope.sources.tables import Tables
from tests import brute_force
from tests.comparing import collect_rows, fetch_sql_rows


def test_approx_provider_counts_within_error_bounds(spark, any_folder):
    exact = fetch_sql_rows(
        any_folder,
        """SELECT ['procedure_department', 'procedure', 'department', 'all']
                      [grouping(procedure_id, department_id) + 1],
                  procedure_id, department_id, count(*), count(DISTINCT doctor_id)
           FROM stored_claims
           WHERE doctor_id + procedure_id + department_id IS NOT NULL
           GROUP BY CUBE (procedure_id, department_id)""",
    )
    actual = collect_rows(markets.approx_provider_counts(spark, any_folder))
    estimates = {row[:4]: row[4] for row in actual}
    assert len(estimates) == len(exact)
    for *group, provider_count in exact:
        assert abs(estimates[tuple(group)] - provider_count) <= max(
            2, 0.05 * provider_count
        )


def test_approx_amount_quartiles_within_error_bounds(spark, any_folder):
    groups = brute_force.group_by_key(
        ((place, measure), value)
        for measure in schemas.CLAIM_MEASURES
        for place, value in fetch_sql_rows(
            any_folder,
            f"SELECT place_of_service, {measure} FROM stored_claims ORDER BY 2",
        )
        if value is not None
    )
    actual = collect_rows(markets.approx_amount_quartiles(spark, any_folder))
    assert len(actual) == len(groups)
    for place, measure, n, *estimates in actual:
        values = groups[place, measure]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            low_rank = bisect_left(values, estimate)
            high_rank = bisect_right(values, estimate)
            assert low_rank < high_rank
            assert (
                low_rank <= (quantile + 0.001) * n + 1
                and high_rank >= (quantile - 0.001) * n - 1
            )


def test_stratified_sample_is_exactly_sized_and_unbiased(spark, any_folder):
    rows = fetch_sql_rows(
        any_folder,
        f"SELECT department_id, rejected, claim_id FROM {statement('shared/claims')} ORDER BY 3",
    )
    strata = brute_force.group_by_key((row[:2], row[2]) for row in rows)
    sample = collect_rows(audit.audit_sample(spark, any_folder))
    quotas = {stratum: math.ceil(len(ids) / 50) for stratum, ids in strata.items()}
    assert (
        Counter(row[1:3] for row in set(sample))
        == Counter(row[1:3] for row in sample)
        == quotas
    )

    percentile_ranks = []
    for claim_id, department, rejected, *stratum_stats in sample:
        ids, quota = strata[department, rejected], quotas[department, rejected]
        assert stratum_stats == [len(ids), quota, len(ids) / quota]
        percentile_ranks.append((ids.index(claim_id) + 0.5) / len(ids))
    assert abs(statistics.fmean(percentile_ranks) - 0.5) <= 2 / math.sqrt(
        len(percentile_ranks)
    )


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark, dirty_folder):
    claims = Tables(spark, dirty_folder).claims
    sample = set(collect_rows(audit_sample(claims, seed=1)))
    assert (
        set(
            collect_rows(audit_sample(claims.orderBy(F.rand(1)).repartition(5), seed=1))
        )
        == sample
    )
    assert set(collect_rows(audit_sample(claims, seed=2))) != sample
