"""Intermediate tables."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from replylake.session import build_session, stored
spark = build_session("local[1]", **{"spark.ui.enabled": "false", "spark.checkpoint.dir": sys.argv[1]})
print(stored(stored(spark.range(3), "first"), "second").count())
"""


def test_intermediate_tables_go_when_the_process_ends(workdir):
    done = subprocess.run([sys.executable, "-c", SCRIPT, workdir], capture_output=True, text=True, timeout=120,
                          env=os.environ | {"PYTHONPATH": os.getcwd()})
    assert done.stdout.split()[-1] == "3", done.stderr
    assert [x for x, _, files in os.walk(workdir) if files] == []
