"""Stored stages go when their owner does, or else when the application ends."""

import os
import subprocess
import sys

PROGRAM = """
import sys
from tessera.session import Stages, build_session, materialize
spark = build_session(master="local[1]", extra={"spark.checkpoint.dir": sys.argv[1]})
stages = Stages(spark)
materialize(spark.range(3), stages)
materialize(spark.range(3))
import os
before = len(os.listdir(sys.argv[1] + "/stages"))
stages.cleanup()
print("stored", before, "left", len(os.listdir(sys.argv[1] + "/stages")))
"""


def test_no_stage_outlives_the_application(tmp_path):
    done = subprocess.run([sys.executable, "-c", PROGRAM, str(tmp_path)], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": os.getcwd()})
    assert "stored 2 left 1" in done.stdout, done.stderr[-2000:]
    assert os.listdir(tmp_path / "stages") == []
