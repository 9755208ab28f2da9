"""Tests for the physical plan properties that determine how jobs scale."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from fenceline.models.segments import steady_stretches
from fenceline.plans import anomalies, ranges, readings


def test_executor_functions_unpickle_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['fenceline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(steady_stretches),
        check=True,
    )
