"""End-to-end CLI tests, from arguments to output tables. The monthly command is covered by the monthly run tests."""

import shutil

import pytest

from rainfare import cli
from rainfare.registry import named_queries
from rainfare.sources.catalog import table_path
from tests.support import assert_same_rows, list_parquet_files


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0

    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed) == list(named_queries())


@pytest.mark.parametrize(
    "option", [["--start-date", "2024-02-30"], ["--max-speed-mph", "nan"]]
)
def test_invalid_policy_option_is_reported_before_reading_input(capsys, option):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "monthly",
                "--trips",
                "absent",
                "--weather",
                "absent",
                "--output",
                "absent",
                *option,
            ]
        )

    assert exc_info.value.code == 2
    assert option[0][2:].replace("-", "_") in capsys.readouterr().err


def test_query_output_is_written_under_query_name(spark, small, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "weather_summary",
                "--data",
                small.folder,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "weather_summary")),
        small.specified("weather_summary"),
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            ["backfill", "--series", "nyc_revised", "--end-date", "2024-01-03"],
            "enriched_trips",
        ),
        (["archive-events"], "events_by_region"),
        (["merge-trips"], "silver_trips"),
        (["issue-receipts"], "receipt_outbox"),
        (["recover-receipts"], "receipt_retries"),
        (["resend-commands"], "command_outbox"),
        (["publish-revenue"], "city_daily_revenue"),
    ],
)
def test_batch_job_writes_output_table(small, tmp_path, command, table):
    assert cli.main([*command, "--data", small.folder, "--output", str(tmp_path)]) == 0

    assert list_parquet_files(tmp_path / table)


@pytest.mark.usefixtures("spark")
def test_replay_quarantine_reprocesses_previously_rejected_trips(
    small, tmp_path, capsys
):
    cli.main(
        [
            "load-trips",
            "--trips",
            table_path(small.folder, "taxi_trips"),
            "--output",
            str(tmp_path),
        ]
    )
    assert "excessive_speed" in capsys.readouterr().out

    cli.main(
        ["replay-quarantine", "--max-speed-mph", "1e30", "--output", str(tmp_path)]
    )
    assert "excessive_speed" not in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_stream_handles_empty_inbox_then_processes_new_files_once(
    small, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "job"
    inbox.mkdir()
    command = [
        "stream",
        "vehicle-state",
        "--inbox",
        str(inbox),
        "--data",
        small.folder,
        "--output",
        str(output),
    ]

    assert cli.main(command) == 0
    assert "nothing has been written" in capsys.readouterr().err

    shutil.copy(table_path(small.folder, "fleet_events"), inbox)
    assert cli.main(command) == 0
    files_before = list_parquet_files(output)
    assert cli.main(command) == 0
    assert list_parquet_files(output) == files_before != set()
