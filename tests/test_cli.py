"""The command-line runner."""

from __future__ import annotations

from civicdesk import __main__ as cli
from tests.conftest import folder


def test_lists_every_job(capsys):
    cli.main(["--list"])
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert "top_complaint_types" in names and "ingest_run_replay" in names
    assert names == sorted(names)


def test_runs_a_job_and_prints_it(spark, capsys):
    cli.main(["top_agencies", folder("sf0.001"), "--rows", "3"])
    out = capsys.readouterr().out
    assert "agency_name" in out and "count" in out
