"""Tests that queries use scalable physical plans and that results do not rely on small inputs."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from remitscope.catalog import QUERIES
from remitscope.jobs import loading, modelling
from remitscope.plans.facts import with_natural_keys
from remitscope.sources.landing import land_deliveries
from remitscope.sources.tables import Tables
from tests.building import claims, make_df, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    check_query,
    collect_rows,
)
from tests.deliveries import EDGE_CASE_DELIVERIES, parse_deliveries

FINANCIAL_COLUMNS = {"total_services", "billed_amount", "paid_amount"}
REQUIRED_FACT_COLUMNS = {
    "headline_financials": FINANCIAL_COLUMNS,
    "lowest_rate_specialties": {"doctor_id", *FINANCIAL_COLUMNS},
    "top_providers_per_specialty": {"doctor_id", "total_services", "paid_amount"},
    "largest_write_offs": {"procedure_id", *FINANCIAL_COLUMNS},
    "spend_by_city": {"doctor_id", *FINANCIAL_COLUMNS},
    "market_concentration": {
        "doctor_id",
        "department_id",
        "total_services",
        "paid_amount",
    },
    "worst_performers": {"doctor_id", "department_id", *FINANCIAL_COLUMNS},
    "rule_violation_counts": {"billed_amount", "allowed_amount", "paid_amount"},
    "zero_billed_count": {"billed_amount"},
}


@pytest.fixture
def plan_of(spark, dirty_folder, capsys):
    """Return a function that captures a query's physical plan as text."""

    def explain(query_name):
        QUERIES[query_name](spark, dirty_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffle_keys_of(spark, dirty_folder, settings, monkeypatch, capsys):
    """Return a function that runs a query and lists the shuffle keys of its table writes."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_keys = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        writer._df.collect()
        writer._df.explain()
        final_plan = re.sub(r"#\d+L?", "", capsys.readouterr().out).partition(
            "Initial Plan"
        )[0]
        shuffle_keys.extend(re.findall(r"hashpartitioning\((.*), \d+\), ", final_plan))
        original_write(writer, *args, **kwargs)

    def collect_shuffle_keys(query_name):
        QUERIES[query_name](spark, dirty_folder)
        return shuffle_keys

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return collect_shuffle_keys


def with_first_attempt_failure(df):
    """Return the same rows, but make every task fail on its first attempt."""

    @F.udf("boolean")
    def is_retry():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor is lost")
        return True

    return df.where(is_retry.asNondeterministic()())


@pytest.mark.parametrize("name", REQUIRED_FACT_COLUMNS)
def test_fact_table_is_scanned_once_with_column_pruning(plan_of, name):
    scans = re.findall(r"ReadSchema: struct<(.*_amount.*)>", plan_of(name))
    assert [set(re.findall(r"(\w+):", scan)) for scan in scans] == [
        REQUIRED_FACT_COLUMNS[name]
    ]


@pytest.mark.parametrize(
    "name",
    [
        "top_providers_per_specialty",
        "market_concentration",
        "local_market_concentration",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["lowest_rate_specialties", "largest_write_offs", "top_billers"]
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["assign_surrogate_key", "payment_pareto", "provider_scorecard", "revenue_cube"],
)
def test_global_rankings_avoid_python_udfs_and_nested_loop_joins(plan_of, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(name))


def test_scorecard_shuffles_unskewed_claims_by_doctor_id_only(shuffle_keys_of):
    shuffle_keys = shuffle_keys_of("provider_scorecard")
    assert "doctor_id" in shuffle_keys and "doctor_id, procedure_id" not in shuffle_keys


def test_scorecard_preaggregates_hot_key_before_repartition(
    spark, tmp_path, monkeypatch
):
    # Procedure 2 ties with 3 only after aggregation, and the null procedure has the highest total.
    payments = [(3, 40), (2, 15), (2, 25), (2, None), (1, None), (4, -5), (None, 900)]
    claim_values = [
        (doctor_id, *payment)
        for doctor_id in [None, 1, 9, *[2] * 300]
        for payment in payments
    ]
    claim_values += [(3, None, 10), (4, 5, -1), (4, 6, None)]
    rows = [
        dict(zip(("doctor_id", "procedure_id", "paid_amount"), claim))
        for claim in claim_values
    ]
    doctors = [{"doctor_id": doctor_id} for doctor_id in range(1, 6)]
    folder = write_tables(tmp_path, fact_claims=claims(*rows), dim_doctors=doctors)
    df_class = type(spark.range(0))
    shuffled_ids = []
    original_repartition = df_class.repartition

    def repartition_spy(df, *args):
        shuffled_ids.extend(collect_rows(df, "doctor_id"))
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    check_query(spark, "provider_scorecard", folder)
    assert shuffled_ids.count((2,)) == 4 and (None,) not in shuffled_ids


def test_scorecard_preserves_duplicate_and_null_doctor_ids(spark, tmp_path):
    doctors = [{"doctor_id": doctor_id} for doctor_id in (1, 1, None)]
    claim_rows = claims({}, {"doctor_id": None}) * 2
    folder = write_tables(tmp_path, fact_claims=claim_rows, dim_doctors=doctors)
    scorecard_df = QUERIES["provider_scorecard"](spark, folder)
    assert_same_rows(
        collect_rows(
            scorecard_df,
            "doctor_id",
            "claims",
            "procedures",
            "total_paid",
            "main_procedure_id",
        ),
        [(1, 2, 1, 80, 1), (1, 2, 1, 80, 1), (None, 0, 0, 0, None)],
    )


def test_history_compares_attributes_in_single_join_on_npi(shuffle_keys_of):
    shuffle_keys = shuffle_keys_of("doctor_history")
    assert set(shuffle_keys) == {"npi_number, specialty, city, state", "npi_number"}


def test_filters_are_pushed_down_to_file_scan(plan_of):
    assert "EqualTo(billed_amount,99999.99)" in plan_of("sentinel_rows")
    assert "In(place_of_service, [F,O])" in plan_of("site_of_service_gap")


@pytest.mark.parametrize(
    "name",
    ["build_fact_claims", "apply_claim_corrections", "revenue_cube", "charge_outliers"],
)
def test_results_are_correct_with_auto_broadcast_disabled(
    spark, settings, dirty_folder, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    check_query(spark, name, dirty_folder)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, dirty_folder, warehouse):
    source_files_df = with_first_attempt_failure(
        make_df(spark, "source_files", EDGE_CASE_DELIVERIES)
    )
    lines_df = with_first_attempt_failure(Tables(spark, dirty_folder).service_lines)
    with warehouse.draft() as draft:
        staged_df = loading.load_source(
            draft, land_deliveries(source_files_df), "medicare"
        )
        star_schema = modelling.write_claims(draft, lines_df)
    assert_same_rows(
        collect_rows(staged_df), parse_deliveries(EDGE_CASE_DELIVERIES, "medicare")
    )
    assert_matches_sql(
        "build_fact_claims", with_natural_keys(star_schema), dirty_folder
    )
