"""The command-line runner lists jobs, writes a job's result, and never replaces a folder."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from draftlens import __main__ as cli


def test_list(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "draft_trend" in names and names == sorted(names)


def test_runs_a_job_into_a_new_folder(spark, data_dir, tmp_path):
    out = tmp_path / "trend"
    assert cli.main(["draft_trend", str(data_dir / "sf0.001"), str(out)]) == 0
    assert pq.read_table(out).num_rows > 0
    with pytest.raises(Exception):
        cli.main(["draft_trend", str(data_dir / "sf0.001"), str(out)])
