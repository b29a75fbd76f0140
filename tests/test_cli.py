"""Tests for the command-line interface."""

import datetime as dt

import pytest

from screenledger import clock
from screenledger.cli import build_parser, main
from tests.support import assert_rows, at, october, write_inputs


def test_options_match_plan_keyword_arguments():
    parse = build_parser().parse_args
    recent_args = parse(
        "recent_closed_cases in --now 2020-10-12T09:30 --no-closed-only".split()
    )
    assert (recent_args.now, recent_args.closed_only) == (
        dt.datetime(2020, 10, 12, 9, 30),
        False,
    )
    assert parse("case_device_audit in --sites 1 2".split()).sites == [1, 2]
    assert parse("backfill_snapshots in --run-dates 2020-10-03".split()).run_dates == [
        october(3)
    ]
    timezone_args = parse("publish_reports in --now 2020-10-12T01:00+02:00".split())
    assert timezone_args.now == at(october(11), 23)
    with pytest.raises(SystemExit):
        parse("ledger_dates in --today 2020-10-01".split())


def test_saves_or_prints_result(spark, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "in", issue_daily=[(october(1), "A", 1, 1, "LMP")]
    )
    output_path = str(tmp_path / "summary")
    main(
        [
            "daily_case_summary",
            input_dir,
            "--today",
            "2020-10-01",
            "--save",
            output_path,
        ]
    )
    assert_rows(spark.read.parquet(output_path), [("LMP", october(1), 1, 0, 1, 0)])
    main(["ledger_dates", input_dir])
    assert "2020-09-30" in capsys.readouterr().out


def test_today_defaults_to_current_utc_date(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(clock.NOW_ENV_VAR)
    days = [
        dt.datetime.now(dt.UTC).date() + dt.timedelta(days=offset)
        for offset in (-3, -2, 5)
    ]
    input_dir = write_inputs(tmp_path / "in", issue_daily=[(day, "A") for day in days])
    main(["outage_cases", input_dir, "--output-dir", str(tmp_path)])
    cases_df = spark.read.parquet(str(tmp_path / "outage_cases"))
    assert_rows(cases_df.select("start_date", "end_date"), [(days[0], days[1])])


def test_missing_input_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="input table issue_daily is missing"):
        main(["case_ledger", str(tmp_path)])
