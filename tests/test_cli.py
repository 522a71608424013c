"""The command line, run as a separate process (it starts and stops its own session)."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tests.conftest import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> str:
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run([sys.executable, "-m", "shopscope", *args], capture_output=True, text=True,
                          env=env, timeout=600, cwd=tempfile.mkdtemp(prefix="shopscope-cli-"))
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_publish_then_resume_keeps_every_table():
    out = tempfile.mkdtemp(prefix="shopscope-cli-out-")
    common = ["--root", data_root("sf0.001"), "--output-root", out, "--database", "cli",
              "--as-of", "2024-07-01"]
    first = [line.split("\t") for line in _run("publish", *common).strip().splitlines()]
    again = [line.split("\t") for line in _run("publish", *common, "--resume").strip().splitlines()]
    assert [r[2] for r in first] == ["written"] * 6
    assert [r[2] for r in again] == ["kept"] * 6
    assert [r[:2] for r in first] == [r[:2] for r in again]
