"""A Hive-format managed table, in its own process: Hive support is fixed per session."""

import os
import subprocess
import sys
import tempfile
import textwrap

SCRIPT = textwrap.dedent(
    """
    import os, sys
    from pyspark.sql import SparkSession
    from loglens.sinks.catalog import append_to_table, create_table

    work = sys.argv[1]
    spark = (
        SparkSession.builder.master("local[2]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("javax.jdo.option.ConnectionURL",
                "jdbc:derby:;databaseName=" + os.path.join(work, "metastore") + ";create=true")
        .enableHiveSupport()
        .getOrCreate()
    )
    create_table(spark, "people_ids", "id BIGINT, name STRING", fmt="hive")
    try:
        create_table(spark, "people_ids", "id BIGINT, name STRING", fmt="hive")
        print("SECOND-CREATE-SUCCEEDED")
    except Exception:
        print("SECOND-CREATE-FAILED")
    append_to_table(spark.createDataFrame([(1, "a"), (2, None)], "x BIGINT, y STRING"), "people_ids")
    rows = sorted(tuple(r) for r in spark.table("people_ids").collect())
    print("ROWS", rows)
    desc = spark.sql("DESCRIBE FORMATTED people_ids").collect()
    print("SERDE", [r[1] for r in desc if r[0].strip() == "Serde Library"])
    spark.stop()
    """
)


def test_hive_text_table_round_trip():
    work = tempfile.mkdtemp(prefix="loglens-hive-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, work], capture_output=True, text=True, timeout=600, env=env, cwd=work
    ).stdout
    assert "SECOND-CREATE-FAILED" in out
    assert "ROWS [(1, 'a'), (2, None)]" in out
    assert "LazySimpleSerDe" in out
