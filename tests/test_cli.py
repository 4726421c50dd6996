"""The command-line runner."""

from __future__ import annotations

import pytest

from phi_lakehouse.cli import jobs, main

from helpers import data_dir


def test_every_job_takes_spark_and_a_folder():
    for name, fn in jobs().items():
        assert fn.__code__.co_varnames[:2] == ("spark", "source_dir"), name


def test_runs_a_job_and_prints_rows(spark, capsys):
    main(["audit_status", data_dir("sf0.001"), "--show", "5"])
    out = capsys.readouterr().out
    assert "log_files" in out and "2024-01-15" in out


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
