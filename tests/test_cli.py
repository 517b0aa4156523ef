"""The command-line entry point, run as a separate process."""

from __future__ import annotations

import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": REPO + os.pathsep + os.environ.get("PYTHONPATH", "")}
    return subprocess.run(
        [sys.executable, "-m", "xmlzones", "--master", "local[2]", *args],
        capture_output=True,
        text=True,
        env=env,
        timeout=600,
    )


def test_promote_command_reports_rows_and_fails_loudly(sf001, scratch):
    common = [
        "promote",
        "--raw-zone", f"{sf001}/raw_book_records.parquet",
        "--processed-zone", f"{scratch}/processed",
        "--declared", f"{sf001}/declared_schemas.parquet",
        "--run-date", "2026-03-05",
    ]
    ok = run_cli(*common, "--schema", "book:1")
    assert ok.returncode == 0, ok.stderr[-2000:]
    report = json.loads(ok.stdout.strip().splitlines()[-1])
    assert report["run_date"] == "2026-03-05" and report["rows"] > 0
    bad = run_cli(*common, "--schema", "book:3")
    assert bad.returncode != 0
    assert "TypeError" in bad.stderr
