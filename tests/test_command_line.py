"""Test the command-line job runner."""

import subprocess
import sys

import pandas as pd
import pytest

from modelyard.__main__ import main


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "training_history_stream" in capsys.readouterr().out


def test_job_discovery_does_not_import_optional_packages():
    script = """
import sys
from modelyard.__main__ import find_jobs
assert "load_delimited" in find_jobs()
assert not {"modelyard.llm", "xxhash", "tokenizers"} & set(sys.modules)
"""
    subprocess.run([sys.executable, "-c", script], check=True, timeout=120)
