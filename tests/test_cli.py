"""Test the CLI using the shared test SparkSession."""

import csv

import pytest

from remitscope import cli
from remitscope.catalog import QUERIES
from tests.building import claims, write_tables


@pytest.fixture
def folder(spark, monkeypatch, tmp_path):
    """Write three claims for two providers in one city; patch the CLI to use the test session."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return write_tables(
        tmp_path / "in",
        fact_claims=claims({}, {}, {"doctor_id": 2, "allowed_amount": 101}),
        dim_doctors=[
            {
                "doctor_id": 1,
                "first_name": "",
                "last_name": 'Lab "A", Inc',
                "city": "Alton",
            },
            {"doctor_id": 2, "first_name": "Ana", "last_name": "Reed", "city": "ALTON"},
        ],
    )


def run_and_read_csv(tmp_path, *args):
    """Run a CLI command with CSV output and return the parsed rows."""
    cli.main([*args, "--save", str(tmp_path / "out"), "--format", "csv"])
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    return list(csv.reader(csv_path.read_text().splitlines()))


def test_list_shows_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [parts[0] for parts in lines if len(parts) == 2] == list(QUERIES)


def test_list_single_query_shows_parameters(capsys):
    cli.main(["list", "spend_by_city"])
    output = capsys.readouterr().out
    assert output.endswith("merge.\n\nParameters: min_claims=500 n=20 year=null\n")


def test_run_applies_parameters_and_preserves_values_in_csv(folder, tmp_path):
    assert run_and_read_csv(
        tmp_path, "run", "top_billers", "--data", folder, "--set", "n=1"
    ) == [
        ["doctor_id", "provider_name", "total_paid", "list_position"],
        ["1", ' Lab "A", Inc', "80.00", "1"],
    ]


def test_run_rejects_unknown_parameter(folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_billers", "--data", folder, "--set", "length=1"])
    assert "length" in capsys.readouterr().err


@pytest.mark.parametrize("name", ["top_billers", "stream_claim_audit"])
def test_run_reports_missing_table_path(folder, capsys, name):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", name, "--data", f"{folder}/mistyped"])
    assert "mistyped/stored_claims.parquet does not exist" in capsys.readouterr().err


def test_sql_comparison_and_grouping_are_case_insensitive(folder, tmp_path):
    statement = """
        SELECT count(*) AS claims FROM fact_claims JOIN dim_doctors USING (doctor_id)
        WHERE city = 'alton' GROUP BY city"""
    assert run_and_read_csv(tmp_path, "sql", statement, "--data", folder) == [
        ["claims"],
        ["3"],
    ]


def test_sql_reads_published_table(folder, tmp_path, warehouse):
    cli.main(
        ["run", "rejected_claims", "--data", folder, "--warehouse", warehouse.location]
    )
    command = (
        "sql",
        "SELECT claim_id FROM rejected_claims",
        "--data",
        warehouse.location,
    )
    assert run_and_read_csv(tmp_path, *command) == [["claim_id"], ["3"]]
