"""The command-line runner lists jobs and runs one."""

import os
import subprocess
import sys
import tempfile

from tests.conftest import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    return subprocess.run([sys.executable, "-m", "rosterkit", *args], cwd=REPO,
                          capture_output=True, text=True, timeout=600)


def test_lists_jobs():
    out = _run("--list")
    assert out.returncode == 0
    assert "prepare_persons_from_records" in out.stdout.split()


def test_writes_a_job_result():
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    out = _run("report_top_countries", f"{data_root()}/sf0.001", "--out", target,
               "--conf", "spark.master=local[2]", "--conf", "spark.sql.shuffle.partitions=2")
    assert out.returncode == 0, out.stderr[-2000:]
    assert os.path.exists(os.path.join(target, "_SUCCESS"))
