"""Dashboard datasets: KPI cards, charts, the department slicer and the revenue cube."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.functions.text import all_of
from remitscope.operators.cleaning import lower_columns
from remitscope.operators.grouping import sum_by
from remitscope.plans.measures import (
    claim_totals,
    collection_rate,
    provider_name,
    rollup_case_insensitive,
)
from remitscope.sources.tables import Star

_CARD_MEASURES = ("total_claims", "total_billed", "total_paid")
_CUBE_ATTRIBUTES = ("department_type", "state", "category", "place_of_service")
# Cube attributes that can vary across a doctor's claims, mapped to the grouping id bit that is set
# when the attribute is rolled up.
_GROUPING_BITS = {"department_type": 8, "category": 2, "place_of_service": 1}


def kpi_cards(claims: DataFrame) -> DataFrame:
    """Return the four KPIs as a single row of numeric values."""
    return claim_totals(claims).select(
        "total_paid",
        "total_billed",
        "total_claims",
        collection_rate().alias("collection_rate"),
    )


def slice_by_department(
    claims: DataFrame,
    departments: DataFrame,
    department_types: str | Iterable[str | None],
) -> DataFrame:
    """Filter claims to the given department types, applying the slicer to downstream reports.

    A ``None`` entry selects the null type, which includes claims from unknown departments.
    """
    department_types = (
        [department_types]
        if isinstance(department_types, str)
        else list(department_types)
    )
    lowercase_types = [
        F.lower(F.lit(name)) for name in department_types if name is not None
    ]
    is_selected = F.lower("department_type").isin(lowercase_types)
    if None in department_types:
        excluded = departments.filter(F.isnotnull("department_type") & ~is_selected)
        return claims.join(excluded, "department_id", "left_anti").select(
            *claims.columns
        )
    selected = departments.filter(is_selected)
    return claims.join(selected, "department_id", "left_semi").select(*claims.columns)


def payments_by_department(claims: DataFrame, departments: DataFrame) -> DataFrame:
    """Sum payments by department type. Claims from unknown departments are grouped under null."""
    return _bucket_totals(claims, departments).select("department_type", "total_paid")


def get_top_buckets_by_payment(
    claims: DataFrame, departments: DataFrame, n: int
) -> list[str]:
    """Return the top ``n`` department types by total paid, as the default slicer selection."""
    payments = payments_by_department(claims, departments).dropna(
        subset="department_type"
    )
    top_rows = payments.orderBy(F.desc("total_paid"), "department_type").take(n)
    return [row.department_type for row in top_rows]


def overview(claims: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute the KPIs for all claims and for each department type in the slicer."""
    per_type = _bucket_totals(claims, departments).select(
        "department_type", *_CARD_MEASURES
    )
    overall = sum_by(per_type, [], _CARD_MEASURES).fillna({"total_claims": 0})
    return (
        per_type.withColumn("scope", F.lit("department"))
        .unionByName(
            overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
        )
        .select(
            "scope",
            "department_type",
            *_CARD_MEASURES,
            collection_rate().alias("collection_rate"),
        )
    )


def worst_performers(
    claims: DataFrame,
    doctors: DataFrame,
    departments: DataFrame,
    min_claims: int = 100,
    n: int = 15,
) -> DataFrame:
    """Return the bottom ``n`` specialties by collection rate, overall and per department type."""
    totals = (
        claim_totals(claims, "doctor_id", "department_id")
        .join(doctors, "doctor_id")
        .join(departments, "department_id", "left")
    )
    group_cols = ["department_type", "specialty"]
    scope = F.when(F.grouping("department_type") == 1, "all").otherwise("department")
    rank_window = Window.partitionBy("scope", "department_type").orderBy(
        "collection_rate", "specialty"
    )
    return (
        lower_columns(totals, group_cols)
        .groupingSets([group_cols, ["specialty"]], *group_cols)
        .agg(
            scope.alias("scope"), *[F.sum(name).alias(name) for name in _CARD_MEASURES]
        )
        .filter(F.col("total_claims") > min_claims)
        .select(
            "scope",
            *group_cols,
            "total_claims",
            collection_rate().alias("collection_rate"),
        )
        .withColumn("list_position", F.row_number().over(rank_window))
        .filter(F.col("list_position") <= n)
    )


def city_paid_vs_rate(per_doctor: DataFrame) -> DataFrame:
    """Compute total paid and collection rate by city, one row per scatter chart point."""
    return rollup_case_insensitive(per_doctor, "city").select(
        "city", "total_paid", collection_rate().alias("collection_rate")
    )


def payments_by_city(per_doctor: DataFrame) -> DataFrame:
    """Sum payments by city."""
    return city_paid_vs_rate(per_doctor).drop("collection_rate")


def top_billers(per_doctor: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` known providers by total paid, ranked from 1."""
    sort_order = [F.desc("total_paid"), F.asc("doctor_id")]
    return (
        per_doctor.filter("is_known")
        .select("doctor_id", provider_name().alias("provider_name"), "total_paid")
        .orderBy(*sort_order)
        .limit(n)
        .withColumn("list_position", F.row_number().over(Window.orderBy(*sort_order)))
    )


def revenue_cube(star: Star) -> DataFrame:
    """Compute measures and exact provider counts for all 16 grouping sets of four attributes.

    ``cube`` with a distinct count would shuffle sixteen copies of every provider's rows. Instead,
    one row per provider is flagged in each cube cell beforehand. The flags are additive, so the
    cube runs over a small table pre-aggregated to the finest grain.
    """
    enriched = (
        lower_columns(star.claims, ["place_of_service"])
        .join(
            lower_columns(star.departments, ["department_type"]),
            "department_id",
            "left",
        )
        .join(lower_columns(star.procedures, ["category"]), "procedure_id", "left")
    )
    flags = _first_row_flags()
    flag_cols = {mask: f"providers_{mask}" for mask in flags}
    flagged = (
        claim_totals(enriched, "doctor_id", *_GROUPING_BITS)
        .withColumns({flag_cols[mask]: flag for mask, flag in flags.items()})
        .join(lower_columns(star.doctors, ["state"]), "doctor_id", "left")
    )
    additive_cols = [*_CARD_MEASURES, *flag_cols.values()]
    grouping_mask = F.col("rolled_up").bitwiseAND(sum(_GROUPING_BITS.values()))
    provider_counts = [
        F.when(grouping_mask == mask, F.col(name)) for mask, name in flag_cols.items()
    ]
    return (
        sum_by(flagged, _CUBE_ATTRIBUTES, additive_cols)
        .cube(*_CUBE_ATTRIBUTES)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *[F.sum(name).alias(name) for name in additive_cols],
        )
        .select(
            F.col("rolled_up").cast("int"),
            *_CUBE_ATTRIBUTES,
            "total_claims",
            F.coalesce(*provider_counts).alias("providers"),
            "total_billed",
            "total_paid",
            collection_rate().alias("collection_rate"),
        )
    )


def _bucket_totals(claims: DataFrame, departments: DataFrame) -> DataFrame:
    per_department = claim_totals(claims, "department_id")
    enriched = per_department.join(departments, "department_id", "left")
    return rollup_case_insensitive(enriched, "department_type")


def _first_row_flags() -> dict[int, Column]:
    """Build a 0/1 flag per grouping set that marks each doctor's first row in each group.

    Keys are bitmasks of the rolled-up ``_GROUPING_BITS`` attributes. Every subset of the three
    attributes is a prefix of one of their three rotations, so three sorts cover all subsets.
    """
    attributes = list(_GROUPING_BITS)
    flags = {0: F.lit(True)}
    for sort_cols in (
        attributes[offset:] + attributes[:offset] for offset in range(len(attributes))
    ):
        doctor_window = Window.partitionBy("doctor_id").orderBy(
            sort_cols
        )  # One row per finest-grain cell.
        for prefix_len in range(len(sort_cols)):
            group_cols = ["doctor_id", *sort_cols[:prefix_len]]
            matches_previous = all_of(
                F.lag(name).over(doctor_window).eqNullSafe(F.col(name))
                for name in group_cols
            )
            flags[sum(_GROUPING_BITS[name] for name in sort_cols[prefix_len:])] = (
                ~matches_previous
            )
    return {
        mask: (F.isnotnull("doctor_id") & flag).cast("int")
        for mask, flag in flags.items()
    }
