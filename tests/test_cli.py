import json

import pytest

from riskloom.cli import build_parser, main
from riskloom.schemas import CASE_SCHEMA, REQUEST_SCHEMA
from tests.builders import case, append_parquet_file, make_request


def test_score_query_export_and_backtest(spark, tmp_path, output, models):
    requests_path = append_parquet_file(
        tmp_path / "requests",
        REQUEST_SCHEMA,
        [make_request(1), make_request(2, amount=7.0)],
    )
    policy_path = tmp_path / "policy.json"
    report_path = str(tmp_path / "report")
    rule = {"name": "TINY", "condition": "amount < 10", "points": 100, "terminal": True}
    policy_path.write_text(json.dumps({"rules": [rule]}))
    path_args = f"--requests {requests_path} --models {models} --output {output}"
    main(f"score {path_args} --policy {policy_path}".split())
    main(f"query --name fraud_stats --data-dir {output} --output {report_path}".split())
    stats = spark.read.parquet(report_path).first()
    assert (stats.total_transactions, stats.total_blocked) == (2, 1)

    main(
        f"export --data-dir {output} --name account_states --output {tmp_path}".split()
    )
    assert spark.read.parquet(f"{tmp_path}/account_states.parquet").count() == 1
    main(f"backtest-policy {path_args} --candidate {policy_path}".split())
    transitions = spark.read.parquet(f"{output}/policy_backtest").collect()
    assert sorted(row[:3] for row in transitions) == [
        ("APPROVE", "APPROVE", 1),
        ("APPROVE", "BLOCK", 1),
    ]


def test_parses_integer_and_boolean_options():
    parse = build_parser().parse_args
    assert (
        parse("compact-log --decisions log --target-bytes 90".split()).target_bytes
        == 90
    )
    assert parse(
        "stream-cases --messages in --output out --skip-backlog".split()
    ).skip_backlog


def test_show_case_prints_only_the_requested_case(spark, tmp_path, capsys):
    cases_path = append_parquet_file(
        tmp_path / "cases", CASE_SCHEMA, [case("a"), case("b")]
    )
    main(f"show-case --cases {cases_path} --case-id B".split())
    stdout = capsys.readouterr().out
    assert "t-b" in stdout and "t-a" not in stdout


@pytest.mark.parametrize(
    "line", ["", "ingest --messages in", "query --name nothing --data-dir d"]
)
def test_rejects_missing_or_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())


def test_list_queries_prints_descriptions(capsys):
    main(["list-queries"])
    assert "\nfraud_stats: The headline figures" in capsys.readouterr().out
    assert "run-service" in build_parser().format_help()
