"""Test that queries run without the package installed on executors."""

import os
import subprocess
import sys
from pathlib import Path

import tunnelair

RUN_ALL_QUERIES = """
import inspect, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from tunnelair.llm import corpus, fingerprints, queries

settings = {"spark.ui.enabled": False, "spark.sql.shuffle.partitions": 2}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
for _, query in inspect.getmembers(queries, inspect.isfunction):
    assert query(spark, sys.argv[2]).collect()
docs = corpus.table(spark, sys.argv[2], "documents")
assert docs.select(fingerprints.fingerprint("text")).collect()
"""


def test_all_operators_run_without_package_on_executors(small_tables, tmp_path):
    root = Path(tunnelair.__file__).parents[1]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", RUN_ALL_QUERIES, root, small_tables]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
