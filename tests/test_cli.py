"""The command line runs the daily export end to end."""

import json
import os
import subprocess
import sys
import tempfile


def test_daily_command(data_root):
    out = tempfile.mkdtemp(prefix="framelabels-cli-")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo, PYSPARK_SUBMIT_ARGS=(
        "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 "
        f"--conf spark.checkpoint.dir={out}/checkpoints "
        f"--conf spark.sql.warehouse.dir={out}/warehouse pyspark-shell"
    ))
    proc = subprocess.run(
        [sys.executable, "-m", "framelabels", "daily", "--source", os.path.join(data_root, "sf0.001"),
         "--run-date", "2024-07-15", "--publish-root", f"{out}/published",
         "--snapshot-path", f"{out}/snapshot/all_labels.csv"],
        capture_output=True, text=True, env=env, cwd=out, timeout=600,
    )
    assert proc.returncode == 0, proc.stderr[-2000:]
    rows = [json.loads(line) for line in proc.stdout.splitlines() if line.startswith("{")]
    assert {r["output"] for r in rows} == {"validated", "all"}
    assert os.path.isdir(f"{out}/published/validated_20240715.csv")
    assert os.path.isdir(f"{out}/snapshot/all_labels.csv")
    left = os.listdir(f"{out}/checkpoints")
    assert not [name for name in left if name.startswith(("daily-rows", "export-jobs", "row-index"))]
