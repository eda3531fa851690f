"""Tests for CLI option forwarding and error reporting."""

from __future__ import annotations

import pytest

from loanscape import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_filters_are_passed_to_report(run, awkward):
    output = run(
        "loans_by_status", awkward, "--statuses", "signed", "--year-from", "2000"
    )
    assert "Signed" in output and "Terminated" not in output


def test_typed_options_are_passed_to_job(run, awkward):
    output = run("portfolio_as_of", awkward, "--day", "2023-05-01", "--show", "500")
    assert "2023-04-30" in output and "2023-05-31" not in output


def test_sql_command_queries_stored_tables(run, awkward):
    assert "Unused" in run(
        "sql", awkward, "--statement", "SELECT country FROM countries"
    )


def test_publishes_bucketed_tables_to_catalog(run, spark, awkward, tmp_path):
    options = (
        "--schema",
        "fast",
        "--buckets",
        "2",
        "--folders",
        "loans",
        f"{tmp_path}/loans",
    )
    assert f"{tmp_path}/loans" in run(
        "publish_stored_tables", awkward, *options, "--show", "99"
    )
    assert spark.catalog.tableExists("fast.loans")
    assert run("loans_by_type", "catalog:fast") == run("loans_by_type", awkward)


def test_rejects_unknown_option_value(run, awkward):
    with pytest.raises(SystemExit, match="2"):
        run("refresh_and_report", awkward, "--source", "spreadsheet")
