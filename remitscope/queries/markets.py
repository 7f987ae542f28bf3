"""Provider, market and pricing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope.plans import estimates, markets, networks, pricing
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import Warehouse


def city_mix_adjusted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's collection rate with the rate expected from its specialty mix.

    ``expected_rate`` applies each specialty's overall rate to the city's mix. A ``location_index``
    near 1 means that the mix, rather than the location, explains the rate.
    """
    tables = Tables(spark, data_dir)
    return markets.city_mix_adjusted_rate(tables.claims, tables.doctors)


def standardized_payment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and standardized payments per city to measure local price levels.

    Standardized amounts exclude geographic adjustments, so a ``price_index`` above 1 means that
    the same services are paid more in that city.
    """
    tables = Tables(spark, data_dir)
    return markets.standardized_payment_gap(tables.claims, tables.doctors)


def service_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's services per patient relative to other providers.

    An ``intensity`` of 2 means twice the services that others perform for the same procedures and
    number of patients.
    """
    return markets.service_intensity(Tables(spark, data_dir).claims)


def local_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure payment concentration among providers per city and department bucket.

    ``hhi`` is the Herfindahl-Hirschman index, which reaches 10,000 for a single provider. Only
    claims with a positive payment and volume are included.
    """
    tables = Tables(spark, data_dir)
    return markets.local_market_concentration(
        tables.claims, tables.doctors, tables.departments
    )


def payment_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers by payments and compute cumulative shares.

    Shows how few providers account for most payments. Tied providers have the same rank and
    cumulative values.
    """
    return markets.payment_pareto(Tables(spark, data_dir).claims)


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's volume, payments, data quality, top procedure and ranking.

    Providers without claims are included. ``specialty_percentile`` is the fraction of providers in
    the same specialty with equal or lower payments.
    """
    tables = Tables(spark, data_dir)
    return markets.provider_scorecard(tables.claims, tables.doctors)


def site_of_service_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare facility and office claims for each procedure.

    Facilities and offices perform different procedures, so their overall rates are not comparable.
    Only valid claims for procedures that occur in both settings are included.
    """
    return pricing.site_of_service_gap(Tables(spark, data_dir).claims)


def write_off_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split billed amounts into fee-schedule reduction, denials, unpaid remainder and payment.

    Aggregates valid claims by specialty, procedure category and place of service. The four
    components sum exactly to the billed total.
    """
    tables = Tables(spark, data_dir)
    return pricing.write_off_breakdown(tables.claims, tables.doctors, tables.procedures)


def procedure_price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charge and payment percentiles for each procedure.

    Percentiles cover valid claims and are exact, weighted by services and never interpolated.
    """
    return pricing.procedure_price_benchmarks(Tables(spark, data_dir).claims)


def charge_outliers(
    spark: SparkSession, data_dir: str, min_peers: int = 20, spreads: float = 3
) -> DataFrame:
    """Find claims whose charge is an outlier for their procedure and place of service.

    An outlier lies more than ``spreads`` interquartile ranges beyond the exact quartiles. Only
    groups with at least ``min_peers`` claims are checked.
    """
    return pricing.charge_outliers(Tables(spark, data_dir).claims, min_peers, spreads)


def trimmed_procedure_charges(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each procedure's typical charge after iterative outlier removal (sigma clipping).

    Under-recorded and placeholder amounts would distort a plain mean. Trimming repeats until all
    remaining log charges are within ``deviations`` standard deviations of their mean.
    """
    return pricing.trimmed_procedure_charges(Tables(spark, data_dir).claims, deviations)


def provider_markup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's markup relative to others billing the same procedures.

    Log charges are fitted as a procedure effect plus a provider effect. Shrinkage keeps providers
    with few claims near a ``markup_factor`` of 1.
    """
    return pricing.provider_markup_effects(Tables(spark, data_dir).claims)


def approx_provider_counts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish mergeable provider sketches; return distinct-provider estimates with subtotals.

    Distinct counts are not additive, but the rows of ``provider_sketches`` can be merged for any
    grouping without rescanning the fact table.
    """
    sketches = estimates.provider_sketches(Tables(spark, data_dir).claims)
    with Warehouse(spark, warehouse).draft() as draft:
        return estimates.provider_counts(draft.write("provider_sketches", sketches))


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of each measure per place of service in one scan."""
    return estimates.amount_quartiles(Tables(spark, data_dir).claims)


def similar_providers(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_procedures: int = 8
) -> DataFrame:
    """Find all pairs of providers who bill similar sets of procedures.

    Matches can serve as peers for comparison or indicate copied billing. The search is exact: no
    pair with a Jaccard similarity of at least ``threshold`` is missed.
    """
    return networks.similar_providers(
        Tables(spark, data_dir).claims, threshold, min_procedures
    )


def practice_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group NPIs into networks linked by shared addresses and organization names.

    Each network is a connected component identified by its minimum NPI. An unlinked provider forms
    a single-member network.
    """
    return networks.practice_networks(Tables(spark, data_dir).service_lines)


def network_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment share of each practice network and of its highest-paid member."""
    return networks.network_concentration(Tables(spark, data_dir).service_lines)


def procedure_bundles(
    spark: SparkSession,
    data_dir: str,
    min_providers: int = 5,
    min_support: float = 0.005,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of procedures billed by the same provider.

    A bundle must meet both ``min_providers`` (a count) and ``min_support`` (a fraction of all
    providers). ``lift`` is its observed frequency divided by that expected by chance.
    """
    claims = Tables(spark, data_dir).claims
    return networks.procedure_bundles(claims, min_providers, min_support, max_size)
