"""Revenue report and dashboard queries.

If the warehouse contains appended releases, each query covers all years unless ``year`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope.jobs import reporting
from remitscope.plans import dashboard, revenue
from remitscope.plans.measures import doctor_totals
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import Warehouse


def publish_revenue_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int | None = None,
    **settings: int,
) -> DataFrame:
    """Publish the five revenue reports together and return their control totals.

    ``settings`` are the fields of :class:`remitscope.jobs.reporting.ReportSettings`.
    """
    star = Tables(spark, data_dir, year).star
    with Warehouse(spark, warehouse).draft() as draft:
        return reporting.write_revenue_reports(
            draft, star, reporting.ReportSettings(**settings)
        )


def lowest_rate_specialties(
    spark: SparkSession,
    data_dir: str,
    min_claims: int = 100,
    n: int = 15,
    year: int | None = None,
) -> DataFrame:
    """Return the ``n`` specialties with the lowest collection rate.

    Only specialties with more than ``min_claims`` claims are included. Amounts and rates are
    formatted as strings. Null rates sort first.
    """
    return revenue.lowest_rate_specialties(
        _load_doctor_totals(spark, data_dir, year), min_claims, n
    )


def top_providers_per_specialty(
    spark: SparkSession, data_dir: str, k: int = 3, year: int | None = None
) -> DataFrame:
    """Return the highest-paid providers in each specialty, including ties.

    Keeps ranks 1 to ``k``, so with ``k=3`` totals of 9, 8, 7, 7 and 6 give four rows. Claims with
    unknown providers are excluded.
    """
    return revenue.top_providers_per_specialty(
        _load_doctor_totals(spark, data_dir, year), k
    )


def largest_write_offs(
    spark: SparkSession,
    data_dir: str,
    min_billed: int = 1_000_000,
    n: int = 15,
    year: int | None = None,
) -> DataFrame:
    """Return the ``n`` procedures with the largest write-offs.

    A write-off is the billed amount minus the paid amount. Only procedures with a billed total
    above ``min_billed`` are included.
    """
    tables = Tables(spark, data_dir, year)
    return revenue.largest_write_offs(tables.claims, tables.procedures, min_billed, n)


def spend_by_city(
    spark: SparkSession,
    data_dir: str,
    min_claims: int = 500,
    n: int = 20,
    year: int | None = None,
) -> DataFrame:
    """Return the top ``n`` cities by total payments.

    Only cities with more than ``min_claims`` claims are included. Claims are grouped by the
    provider's city, so cities with the same name in different states are combined.
    """
    return revenue.spend_by_city(
        _load_doctor_totals(spark, data_dir, year), min_claims, n
    )


def market_concentration(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return each department bucket's highest-paid provider and their share of its payments.

    Ties are included, and rows are sorted by concentration in descending order.
    """
    tables = Tables(spark, data_dir, year)
    return revenue.market_concentration(
        tables.claims, tables.doctors, tables.departments
    )


def headline_financials(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return formatted claim, service and dollar totals and the overall payment-to-charge rate."""
    return revenue.headline_financials(Tables(spark, data_dir, year).claims)


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Refresh the dashboard overview page with the KPIs for each slicer selection.

    Publishes ``dashboard_cards`` and ``dashboard_payments_by_department``. Claims with unknown
    departments form a separate bucket, so the buckets sum to the grand total.
    """
    tables = Tables(spark, data_dir, year)
    with Warehouse(spark, warehouse).draft() as draft:
        return reporting.write_overview_page(draft, tables.claims, tables.departments)


def dashboard_geography(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Refresh the dashboard geography page with payments and rate per city, and the top billers.

    Publishes ``dashboard_cities`` and ``dashboard_top_billers``. Claims with unknown providers are
    grouped under a null city, so the city totals reconcile with the fact table.
    """
    tables = Tables(spark, data_dir, year)
    with Warehouse(spark, warehouse).draft() as draft:
        return reporting.write_geography_page(draft, tables.claims, tables.doctors)


def kpi_cards(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Return the dashboard's four KPIs as numeric values."""
    return dashboard.kpi_cards(Tables(spark, data_dir, year).claims)


def payments_by_department(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return total payments per department bucket."""
    tables = Tables(spark, data_dir, year)
    return dashboard.payments_by_department(tables.claims, tables.departments)


def slice_by_department(
    spark: SparkSession,
    data_dir: str,
    buckets: str | list[str | None] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Filter claims by department bucket, defaulting to the bucket with the highest payments.

    ``buckets`` is a name or a list of names. A ``None`` in the list matches claims with no bucket.
    """
    tables = Tables(spark, data_dir, year)
    if buckets is None:
        buckets = dashboard.get_top_buckets_by_payment(
            tables.claims, tables.departments, n=1
        )
    return dashboard.slice_by_department(tables.claims, tables.departments, buckets)


def worst_performers(
    spark: SparkSession,
    data_dir: str,
    min_claims: int = 100,
    n: int = 15,
    year: int | None = None,
) -> DataFrame:
    """Return the lowest-rate specialties overall and for each department slicer selection."""
    tables = Tables(spark, data_dir, year)
    return dashboard.worst_performers(
        tables.claims, tables.doctors, tables.departments, min_claims, n
    )


def payments_by_city(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return total payments per city."""
    return dashboard.payments_by_city(
        _load_doctor_totals(spark, data_dir, year, "left")
    )


def city_paid_vs_rate(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return total payments and collection rate per city."""
    return dashboard.city_paid_vs_rate(
        _load_doctor_totals(spark, data_dir, year, "left")
    )


def top_billers(
    spark: SparkSession, data_dir: str, n: int = 10, year: int | None = None
) -> DataFrame:
    """Return the top ``n`` providers by total payments."""
    return dashboard.top_billers(_load_doctor_totals(spark, data_dir, year), n)


def revenue_cube(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Aggregate the dashboard measures over a cube of bucket, state, category and place.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1 respectively), which
    distinguishes subtotals from null values. 15 is the grand total.
    """
    return dashboard.revenue_cube(Tables(spark, data_dir, year).star)


def _load_doctor_totals(
    spark: SparkSession, data_dir: str, year: int | None, how: str = "inner"
) -> DataFrame:
    tables = Tables(spark, data_dir, year)
    return doctor_totals(tables.claims, tables.doctors, how)
