"""The command line runs a job in its own process and prints the result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import mercato


def test_command_line_runs_a_scoped_job(sf001):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(mercato.__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = tempfile.mkdtemp(prefix="cli-")
    done = subprocess.run(
        [sys.executable, "-m", "mercato", "scoped_kpis", sf001, "--out", out, "--statuses", "delivered,shipped"],
        capture_output=True, text=True, env=env, cwd=out, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "product_revenue" in done.stdout and "aov" in done.stdout
    bad = subprocess.run(
        [sys.executable, "-m", "mercato", "monthly_sales", sf001, "--states", "AA"],
        capture_output=True, text=True, env=env, cwd=out, timeout=600,
    )
    assert bad.returncode != 0 and "apply only" in bad.stderr
