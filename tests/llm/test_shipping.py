"""Test that executors can run the operators without beaconlake installed."""

import os
import subprocess
import sys
from pathlib import Path

import beaconlake

APPLICATION_SCRIPT = """
import sys
library, corpus = sys.argv[1:]
sys.path.insert(0, library)
from beaconlake.llm import queries
from beaconlake.parallel import run_together
from beaconlake.session import local_options, start_session

spark = start_session("shipping", local_options(4, memory="2g"))
names = '''simhash_groups nearest_neighbours predicted_languages quality_scores embedding_groups
    token_lengths token_digests repeated_passages'''.split()
run_together(*(lambda name=name: getattr(queries, name)(spark, corpus).collect() for name in names))
"""


def test_executors_do_not_require_installed_package(sample, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        Path(beaconlake.__file__).parents[1],
        sample,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
