"""The command line runs a job over a folder and writes its result."""

import os
import subprocess
import sys


def test_cli_writes_job_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "dim_depot")
    env = {**os.environ, "PYTHONPATH": os.getcwd()}
    subprocess.run(
        [sys.executable, "-m", "distrilake", "dim_depot", os.path.join(data_dir, "sf0.001"), "--out", out, "--master", "local[2]",
         ],
        check=True, env=env, capture_output=True, timeout=600,
    )
    rows = spark.read.parquet(out).collect()
    assert rows and {"bodega", "movements", "products"} <= set(rows[0].asDict())
