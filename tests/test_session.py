"""Where jobs keep their tables when the cluster names no checkpoint folder."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from marketfold.session import materialize, storage_root
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = storage_root(spark)
assert root.endswith("/marketfold") and spark.sparkContext.getCheckpointDir().startswith(root)
assert materialize(spark.range(5)).count() == 5
print("OK")
"""


def test_storage_root_without_checkpoint_setting():
    folder = tempfile.mkdtemp(prefix="marketfold-session-")
    conf_dir = os.path.join(folder, "conf")
    os.makedirs(conf_dir)
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", SCRIPT, root, os.path.join(folder, "warehouse")],
                         env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "OK" in out.stdout


def test_written_table_leaves_no_shuffle_files(tmp_path):
    script = """
import pathlib, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from marketfold.session import materialize
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.local.dir", sys.argv[2])
         .config("spark.sql.warehouse.dir", sys.argv[2] + "/warehouse").getOrCreate())
assert materialize(spark.range(1000).repartition(3, "id").groupBy("id").count()).count() == 1000
assert not list(pathlib.Path(sys.argv[2]).rglob("shuffle_0_*.data"))
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", script, root, str(tmp_path)], capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]


def test_size_check_is_redone_for_a_new_job_after_the_table_grows(spark, scratch):
    """A re-read of an appended path has the same plan hash; opening a job's tables forgets the
    earlier check, so the grown table is counted again."""
    from marketfold.session import is_bounded
    from marketfold.sources.tables import Tables

    path = f"{scratch}/grows"
    spark.range(3).write.parquet(path)
    assert is_bounded(spark.read.parquet(path), 5)
    spark.range(3, 10).write.mode("append").parquet(path)
    Tables(spark, scratch)
    assert not is_bounded(spark.read.parquet(path), 5)
