"""Tests for the CLI and its settings."""

import tomllib
from dataclasses import asdict
from pathlib import Path
from unittest import mock

import pytest

from larder import cli
from larder.settings import DEFAULTS, PolicyMode
from larder.storage.store import Store
from tests.support import rows, make_sale, write_tables


@pytest.fixture
def run(spark, output_dir):
    """Provide a function that runs the CLI on the test SparkSession and returns its exit code."""

    def run_job(job: str, data_dir: str, *options: str) -> int:
        with mock.patch.object(cli, "build_session", return_value=spark):
            return cli.main(
                [job, "--input", data_dir, "--output", output_dir, *options]
            )

    return run_job


def test_settings_precedence_is_cli_then_config_file_then_defaults(
    spark, run, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "in", till_sales=[make_sale(n, 5) for n in range(1, 20)]
    )
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        '[model]\ntrees = 2\n[policy]\nmode = "balanced"\nmin_order_quantity = 8\n'
    )
    options = ["--config", str(config_path), "--set", "policy.min_order_quantity=9"]
    assert run("policy_order_job", data_dir, *options, "--policy", "service_first") == 0
    orders_df = Store(spark, output_dir).latest().read("orders")
    assert rows(orders_df, "policy_mode", "order_qty") == [("service_first", 9)]


def test_query_output_table_is_named_after_query(spark, run, odd_dir, output_dir):
    assert (
        run("loss_feed_scan", odd_dir, "--start", "2024-12-01", "--end", "2024-12-31")
        == 0
    )
    assert Store(spark, output_dir).latest().read("loss_feed_scan").count() == 1


@pytest.mark.parametrize(
    ("job", "message"),
    [
        ("policy_order_job", "there are no orders"),
    ],
)
def test_job_with_empty_result_fails_and_keeps_previous_run_as_latest(
    spark, run, empty_dir, output_dir, caplog, job, message
):
    with Store(spark, output_dir).commit() as previous_run:
        pass
    assert run(job, empty_dir) == 1
    assert message in caplog.text
    assert Store(spark, output_dir).latest() == previous_run


def test_session_defaults_do_not_override_existing_config(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    assert (
        cli.build_session().conf.get("spark.sql.session.timeZone") == time_zone != "UTC"
    )


def test_missing_input_reports_failure(run, tmp_path, caplog):
    assert run("daily_demand", str(tmp_path / "typo")) == 1
    assert "typo/till_sales.parquet" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        ["policy_order_job", "--policy", "lean"],
        ["policy_order_job", "--set", "policy.mode=lean"],
        ["policy_order_job", "--config", "absent.toml"],
        ["feed_ingest_job", "--start", "2024-01-01"],
        ["feed_ingest_job", "--start", "2024-02-01", "--end", "2024-01-01"],
    ],
)
def test_rejects_invalid_arguments(run, empty_dir, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(arguments[0], empty_dir, *arguments[1:])
    assert exc_info.value.code == 2


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_override_changes_only_specified_keys():
    overridden = DEFAULTS.override(
        {"policy": {"mode": "WASTE_FIRST"}, "replay": {"initial_stock": 9}}
    )
    assert overridden.policy.mode is PolicyMode.WASTE_FIRST
    default_values = {"policy": {"mode": "balanced"}, "replay": {"initial_stock": 50}}
    assert overridden != DEFAULTS == overridden.override(default_values)


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"polcy": {}}, "has no polcy"),
        ({"policy": "balanced"}, "is a section"),
        ({"model": {"trees": "many"}}, "model.trees takes int"),
        ({"replay": {"enabled": "no"}}, "takes bool"),
        ({"model": {"train_fraction": 1}}, "between 0 and 1"),
        ({"features": {"lags": [0, 1]}}, "leak"),
        ({"demand": {"outlier_method": "mad"}}, "not one of iqr, zscore"),
    ],
)
def test_rejects_invalid_settings(changes, message):
    with pytest.raises(ValueError, match=message):
        DEFAULTS.override(changes)


def test_readme_matches_default_settings():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    documented = tomllib.loads(readme.split("```toml")[1].split("```")[0])
    assert DEFAULTS.override(documented) == DEFAULTS
    assert {name: set(section) for name, section in documented.items()} == {
        name: set(section) for name, section in asdict(DEFAULTS).items()
    }
