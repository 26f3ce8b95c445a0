from __future__ import annotations

import pytest

from playmart.cli import COMMANDS, build_parser, main
from playmart.operators.plays import play_facts
from playmart.plans import facts
from tests.support import to_multiset

# Each job that stores something, with the place where files must appear.
OUTPUTS = {
    "load-tracks": "dim_tracks",
    "load-users": "dim_users",
    "load-artists": "bridge_track_artists",
    "refresh-tracks": "quarantine_responses",
    "upsert-users": "dim_users",
    "profile-history": "user_profile_history",
    "generate-day 2025-03-31 --through 2025-04-01 --active-fraction 1": "event_month=4",
    "load-day 2024-12-31": "play_start_date_dim_id=20241231",
    "backfill --first 2025-01-01": "play_start_date_dim_id=20250228",
    "load-late-events": "fact_load_progress",
    "load-event-facts": "fct_user_events",
    "ingest-records": "quarantine_records",
    "compact-events": "event_year=2010",
    "validate-events": "valid_events",
    "sample-listeners": "sampled_events",
    "publish-reports": "peak_concurrency",
    "train-models 2025-01-01": "model=genres",
    "erase-accounts": "event_year=2024",
    "stream-records": "quarantine_stream_records",
    "stream-facts": "fct_trackplays_undated",
    "stream-trends": "trending_tracks",
    "stream-sessions": "closed_sessions",
    "stream-alerts": "unfinished_play_alerts",
    "stream-totals": "changes",
    "stream-accounts": "changes",
    "rekey-facts": "quarantine_stored_facts",
    "query track_plays": "output",
    "bootstrap 2025-05-01T00:00:00 --users 50": "event_month=5",
}


@pytest.fixture(scope="module")
def lake(spark, awkward_dir, tmp_path_factory):
    """Runs a job on a loaded log and warehouse, and returns the files that it added."""
    root = tmp_path_factory.mktemp("lake")
    options_of = {
        command.__name__.replace("_", "-"): options
        for command, options in COMMANDS.items()
    }

    def run(job: str, *arguments: str) -> set:
        places = {
            "--input": awkward_dir,
            "--log": root / "log",
            "--warehouse": root / "warehouse",
            "--database": "command_line",
            **{f"--{name}": root / job / name for name in ("state", "table", "output")},
        }
        before = set(root.rglob("*.parquet"))
        main(
            [
                job,
                *arguments,
                *(
                    f"{option}={place}"
                    for option, place in places.items()
                    if option in options_of[job]
                ),
            ]
        )
        return set(root.rglob("*.parquet")) - before

    run("initial-load")
    run("append-events")
    return run


@pytest.mark.parametrize("job", OUTPUTS)
def test_each_job_stores_its_output(lake, job):
    assert any(OUTPUTS[job] in file.parts for file in lake(*job.split()))


def test_the_audit_is_shown(lake, capsys):
    assert not lake("audit")
    assert "orphan_facts" in capsys.readouterr().out


def test_the_command_line_builds_a_warehouse_and_reruns_a_day(
    spark, awkward_dir, warehouse, log, tmp_path, capsys
):
    where = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        warehouse.database,
    ]
    main(
        [
            "initial-load",
            "--input",
            awkward_dir,
            "--invent-users",
            "30",
            "--pool-fraction",
            "1",
            *where,
        ]
    )
    for day in ("2024-12-31", "2025-01-01", "2024-12-31"):
        main(
            [
                "daily-etl",
                day,
                "--log",
                log.path,
                "--active-fraction",
                "1",
                "--max-events",
                "4",
                *where,
            ]
        )
    assert to_multiset(log.read().select("event_day")) == {(31,): 120, (1,): 120}
    assert to_multiset(facts.read_facts(warehouse)) == to_multiset(
        play_facts(log.read(), *facts.read_dimensions(warehouse))
    )
    assert "play_duration_ms" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no folder for 2020-01-01"):
        main(["load-day", "2020-01-01", "--log", log.path, *where])


@pytest.mark.parametrize("day", ["2024-12-32", "2024-13-01", "yesterday"])
def test_the_command_line_refuses_invalid_dates(day):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["load-day", day, "--log", "log", "--warehouse", "warehouse"]
        )


def test_every_command_and_query_is_described(capsys):
    assert all(command.__doc__ for command in COMMANDS)
    main(["list-queries"])
    assert "track_plays: The events paired into plays" in capsys.readouterr().out
