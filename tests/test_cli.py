import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_cli_lists_every_job():
    from arrears.__main__ import available_jobs

    jobs = available_jobs()
    assert "interest_report" in jobs and "booking_interest_totals" in jobs
    assert not any(name.startswith("_") for name in jobs)


def test_cli_writes_a_job_result(spark, data_dir, tmp_path):
    out = tmp_path / "totals"
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    run = subprocess.run(
        [sys.executable, "-m", "arrears", "booking_interest_totals", os.path.join(data_dir, "sf0.001"), str(out),
         "--as-of", "2024-12-31"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    assert spark.read.parquet(str(out)).count() > 0
