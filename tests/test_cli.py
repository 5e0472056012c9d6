"""Test each CLI command end to end, from arguments to output table."""

import json

import pytest

from tests.odd_tables import generate_edge_case_tables, write_table
from tillwind.catalog import QUERIES
from tillwind.cli import main
from tillwind.sinks.table import Table


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("query peak_hour", "peak_hour"),
        ("bakery-report", "top_articles"),
        ("bakery-audit", "null_rows"),
        ("bakery-clean", "published"),
        ("customer-360 --closing-week 2023-W50", "customer360"),
        ("load-deaths", "yearly_deaths"),
        ("assemble-deaths", "requests"),
        ("load-feed forecast", "forecasted_weather"),
        ("load-weather --max-polls 1", "history_readings"),
    ],
)
def test_command_writes_output_table(spark, odd_data, tmp_path, command, table):
    main([*command.split(), "--data", odd_data, "--output", str(tmp_path)], spark)
    assert not Table(spark, str(tmp_path / table)).read().isEmpty()


def test_stream_command_processes_input_directory(spark, tmp_path):
    write_table(
        tmp_path,
        "order_facts",
        generate_edge_case_tables()["order_facts"],
        "part-0.parquet",
    )
    main(
        [
            "stream",
            "customer_order_streaks",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert not Table(spark, f"{tmp_path}/out/streaks").read().isEmpty()


def test_compact_command_merges_table_files(spark, tmp_path):
    Table(spark, f"{tmp_path}/numbers").append(spark.range(0, 100, 1, 4))
    main(["compact", "numbers", "--output", str(tmp_path)], spark)
    assert len(Table(spark, f"{tmp_path}/numbers").read().inputFiles()) == 1
