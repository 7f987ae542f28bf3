"""Test iterative queries with no SQL equivalent against brute-force results on full tables."""

import math
from collections import Counter
from itertools import combinations, pairwise

import pytest

from remitscope.queries import enforcement, markets
from remitscope.queries.sql import statement
from tests import brute_force
from tests.building import make_service_line, write_tables
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows


def brute_force_networks(folder):
    """Map each NPI to the set of NPIs in its practice network (connected component)."""
    lines = fetch_sql_rows(
        folder,
        f"""SELECT {statement("shared/npi")} AS npi_number,
                   lower(trim(COLUMNS(['last_name', 'entity_code', 'street1', 'zip']), ' '))
            FROM staging_medicare WHERE npi_number IS NOT NULL""",
    )
    keyed_npis = [
        ((street, zip_code), npi)
        for npi, _, _, street, zip_code in lines
        if street and zip_code
    ]
    keyed_npis += [
        (name, npi) for npi, name, entity, _, _ in lines if entity == "o" and name
    ]
    edges = [
        pair
        for group in brute_force.group_by_key(keyed_npis).values()
        for pair in pairwise(group)
    ]
    return brute_force.components({row[0] for row in lines}, edges)


def test_practice_networks(spark, any_folder):
    networks = brute_force_networks(any_folder)
    assert_same_rows(
        collect_rows(markets.practice_networks(spark, any_folder)),
        [(npi, min(network), len(network)) for npi, network in networks.items()],
    )


def test_practice_networks_ignore_blank_keys_and_individual_names(spark, tmp_path):
    lines = [
        make_service_line(npi="1", street1="1 Main", zip="1"),
        make_service_line(npi="2", street1=" 1 MAIN", zip="1 "),
        make_service_line(npi="02", entity_code="O", last_name="Acme"),
        make_service_line(npi="3", entity_code=" o", last_name="ACME "),
        make_service_line(
            npi="4", entity_code="I", last_name="Acme", street1="1 Main", zip="2"
        ),
        make_service_line(
            npi="5", entity_code="O", last_name=" ", street1="1 Main", zip=""
        ),
        make_service_line(
            npi="6", entity_code="O", last_name=" ", street1="1 Main", zip=""
        ),
    ]
    networks = markets.practice_networks(
        spark, write_tables(tmp_path, staging_medicare=lines)
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert_same_rows(collect_rows(networks), expected)


def test_network_concentration_sums_member_payments(spark, tmp_path):
    same_org = {"entity_code": "O", "last_name": "Acme"}
    lines = [
        make_service_line(npi="1", avg_payment_amount="$30", **same_org),
        make_service_line(
            npi="2", avg_payment_amount="$10", total_services="3", **same_org
        ),
        make_service_line(npi="3", avg_payment_amount="$40"),
        make_service_line(npi="4", avg_payment_amount="n/a"),
        make_service_line(npi="none", avg_payment_amount="$900"),
    ]
    shares = markets.network_concentration(
        spark, write_tables(tmp_path, staging_medicare=lines)
    )
    assert_same_rows(
        collect_rows(shares),
        [(1, 2, 60, 30, 0.6, 0.3), (3, 1, 40, 40, 0.4, 0.4), (4, 1, 0, 0, 0.0, 0.0)],
    )


def test_network_concentration(spark, dirty_folder):
    paid_sql = f"""SELECT npi_number, coalesce(sum(paid_amount::DECIMAL(26, 2) * services), 0)
               FROM {statement("shared/read_lines")} WHERE npi_number IS NOT NULL GROUP BY 1"""
    paid_by_npi = dict(fetch_sql_rows(dirty_folder, paid_sql))
    expected = []
    for network in set(brute_force_networks(dirty_folder).values()):
        amounts = [agg(paid_by_npi[npi] for npi in network) for agg in (sum, max)]
        shares = [float(amount / sum(paid_by_npi.values())) for amount in amounts]
        expected.append((min(network), len(network), *amounts, *shares))
    assert_same_rows(
        collect_rows(markets.network_concentration(spark, dirty_folder)), expected
    )


def test_hospital_entity_resolution(spark, any_folder):
    rows = fetch_sql_rows(
        any_folder,
        """SELECT lower(trim(COLUMNS(['hosp_name', 'hosp_address', 'city', 'state']), ' '))
           FROM staging_hospitals""",
    )
    counts = Counter(row for row in rows if all(row))
    edges = [
        (a, b)
        for block in brute_force.group_by_key(
            (variant[2:], variant) for variant in counts
        ).values()
        for a, b in combinations(block, 2)
        if brute_force.within_edit_distance(a[0], b[0], 2)
        and brute_force.within_edit_distance(a[1], b[1], 2)
    ]
    expected = []
    for variant, cluster in brute_force.components(counts, edges).items():
        canonical = min(cluster, key=lambda candidate: (-counts[candidate], candidate))
        expected.append((*variant, counts[variant], len(cluster), *canonical[:2]))
    assert edges
    assert_same_rows(
        collect_rows(enforcement.hospital_entity_resolution(spark, any_folder)),
        expected,
    )


def test_trimmed_procedure_charges(spark, any_folder):
    charges = fetch_sql_rows(
        any_folder,
        """SELECT procedure_id, billed_amount FROM stored_claims
           WHERE procedure_id IS NOT NULL AND billed_amount > 0""",
    )
    charges_by_procedure = brute_force.group_by_key(charges)
    assert_same_rows(
        collect_rows(markets.trimmed_procedure_charges(spark, any_folder)),
        [
            (key, *brute_force.trimmed(values))
            for key, values in charges_by_procedure.items()
        ],
    )


def test_provider_markup_effects(spark, any_folder):
    charges = fetch_sql_rows(
        any_folder,
        """SELECT doctor_id, procedure_id, ln(billed_amount) FROM stored_claims
           WHERE doctor_id + procedure_id IS NOT NULL AND billed_amount > 0""",
    )
    actual = collect_rows(markets.provider_markup_effects(spark, any_folder))
    assert {doctor: n for doctor, n, _ in actual} == Counter(row[0] for row in charges)
    expected = {
        doctor: math.exp(e) for doctor, e in brute_force.owner_effects(charges).items()
    }
    assert {doctor: factor for doctor, _, factor in actual} == pytest.approx(
        expected, rel=0.006
    )
