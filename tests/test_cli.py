"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from pedalflow.cli import main
from pedalflow.plans import catalog
from pedalflow.sources.files import monthly_file_names
from tests.rows import station, trip_line, write_lines


def test_all_jobs_are_listed_with_descriptions_and_documented_in_readme(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == catalog.jobs().keys()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_run_writes_job_output(spark, sample_dir, tmp_path):
    main(["run", "rides_by_daypart", sample_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_run_applies_supported_settings_and_rejects_unknown_settings(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "top_start_stations",
            sample_dir,
            "--set",
            "k=3",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    with pytest.raises(SystemExit, match="cannot set month"):
        main(["run", "top_start_stations", sample_dir, "--set", "month=3"])


def test_study_and_ingest_commands_read_raw_json_files(spark, tmp_path, capsys):
    for name in monthly_file_names(2018, pattern="{period}_Rides.json"):
        write_lines(tmp_path / "in" / name, [trip_line()])
    input_dir, study_dir, ingest_dir = (
        str(tmp_path / name) for name in ("in", "study", "ingest")
    )
    snapshot_line = json.dumps({"_id": "2018-01-01T10:00:00", "stations": [station(2)]})
    snapshots_dir = str(
        Path(
            write_lines(tmp_path / "polls" / "Stations_201801.json", [snapshot_line])
        ).parent
    )
    main(
        [
            "study",
            input_dir,
            "2018",
            study_dir,
            "--pattern",
            "{period}_Rides.json",
            "--stations",
            snapshots_dir,
        ]
    )
    stdout = capsys.readouterr().out
    assert "winter" in stdout and "Station 2" in stdout
    main(["ingest", input_dir, ingest_dir])
    assert spark.read.parquet(f"{ingest_dir}/trips").count() == 12
