"""Provider similarity, practice networks, hospital entity resolution and procedure bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.functions.claims import total_amount
from remitscope.functions.money import dollar_sum_or_zero, safe_ratio
from remitscope.functions.text import all_of, is_non_empty, normalize_text
from remitscope.operators.components import connected_components
from remitscope.operators.edit_similarity import find_similarity_links
from remitscope.operators.itemsets import frequent_itemsets
from remitscope.operators.joins import join_to_aggregate
from remitscope.operators.set_similarity import find_similar_sets
from remitscope.plans.dimensions import provider_lines
from remitscope.plans.facts import parse_measure
from remitscope.sources.scratch import materialize


def similar_providers(
    claims: DataFrame, threshold: float = 0.8, min_procedures: int = 8
) -> DataFrame:
    """Find provider pairs whose procedure sets have Jaccard similarity >= ``threshold``."""
    pairs = find_similar_sets(
        claims, "doctor_id", "procedure_id", threshold, min_procedures
    )
    return pairs.toDF("doctor_a", "doctor_b", "shared_procedures", "similarity")


def procedure_bundles(
    claims: DataFrame,
    min_providers: int = 5,
    min_support: float = 0.005,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more procedures billed by the same providers."""
    itemsets = frequent_itemsets(
        claims, "doctor_id", "procedure_id", min_providers, min_support, max_size
    )
    return itemsets.filter("size(items) > 1").selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS bundle",
        "size(items) AS bundle_size",
        "owners AS providers",
        "support",
        "lift",
    )


def practice_networks(lines: DataFrame) -> DataFrame:
    """Group providers into connected components linked by shared address or organization name."""
    organization = F.when(
        normalize_text("entity_code") == "o", normalize_text("last_name")
    )
    attributes = materialize(
        provider_lines(
            lines.select("npi", "street1", "zip", "entity_code", "last_name")
        )
        .distinct()
        .select(
            "npi_number",
            normalize_text("street1").alias("street"),
            normalize_text("zip").alias("zip"),
            organization.alias("organization"),
        )
    )
    edges = _build_edges_by_attribute(attributes, ["street", "zip"]).union(
        _build_edges_by_attribute(attributes, ["organization"])
    )
    providers = _add_component(
        attributes.select("npi_number").distinct(), "npi_number", edges
    )
    networks = providers.groupBy("component").agg(
        F.min("npi_number").alias("network_id"), F.count("*").alias("network_size")
    )
    return join_to_aggregate(providers, networks, ["component"]).drop("component")


def network_concentration(lines: DataFrame) -> DataFrame:
    """Sum payments by network, with each network's and its top provider's share of all payments.

    The difference between the two shares is the concentration that a per-NPI report misses.
    """
    line_measures = provider_lines(lines).select(
        "npi_number", parse_measure("paid_amount"), parse_measure("total_services")
    )
    payments = line_measures.groupBy("npi_number").agg(
        dollar_sum_or_zero(total_amount("paid_amount")).alias("paid")
    )
    networks = materialize(
        practice_networks(lines)
        .join(payments, "npi_number")
        .groupBy("network_id")
        .agg(
            F.count("*").alias("providers"),
            F.sum("paid").alias("total_paid"),
            F.max("paid").alias("top_provider_paid"),
        )
    )
    grand_total = networks.agg(F.sum("total_paid")).scalar()
    return networks.withColumns(
        {
            "network_share": safe_ratio("total_paid", grand_total),
            "top_provider_share": safe_ratio("top_provider_paid", grand_total),
        }
    )


def hospital_entity_resolution(actions: DataFrame, max_edits: int = 2) -> DataFrame:
    """Map each hospital spelling variant to the most frequent one in its connected component.

    Two variants in the same city are linked if their names and addresses are each within an edit
    distance of ``max_edits``.
    """
    hospital_keys = ["hospital_name", "address", "city", "state"]
    variants = materialize(
        actions.withColumnsRenamed(
            {"hosp_name": "hospital_name", "hosp_address": "address"}
        )
        .select(*[normalize_text(name).alias(name) for name in hospital_keys])
        .filter(all_of(is_non_empty(name) for name in hospital_keys))
        .groupBy(*hospital_keys)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("variant", F.monotonically_increasing_id())
    )
    edges = find_similarity_links(
        variants, "variant", ["city", "state"], ["address", "hospital_name"], max_edits
    )
    variants = _add_component(variants, "variant", edges)
    most_frequent = F.min(F.struct(-F.col("n_rows"), "hospital_name", "address"))
    hospitals = variants.groupBy("component").agg(
        F.count("*").alias("variants"),
        most_frequent["hospital_name"].alias("canonical_name"),
        most_frequent["address"].alias("canonical_address"),
    )
    return join_to_aggregate(variants, hospitals, ["component"]).drop(
        "component", "variant"
    )


def _build_edges_by_attribute(attributes: DataFrame, join_keys: list[str]) -> DataFrame:
    """Link providers sharing ``join_keys`` to the group's lowest NPI, avoiding all-pairs edges."""
    providers = attributes.filter(all_of(is_non_empty(name) for name in join_keys))
    hubs = providers.groupBy(*join_keys).agg(
        F.min("npi_number").alias("a"), F.count("*").alias("n")
    )
    return join_to_aggregate(providers, hubs.filter("n > 1"), join_keys).selectExpr(
        "a", "npi_number AS b"
    )


def _add_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component`` ID. Isolated nodes use their own key."""
    components = connected_components(edges).withColumnRenamed("node", key)
    labelled_nodes = nodes.join(components, key, "left")
    return materialize(
        labelled_nodes.withColumn("component", F.coalesce("component", key))
    )
