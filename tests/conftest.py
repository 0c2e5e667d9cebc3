import glob
import os
import shutil
import tempfile

import duckdb

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.parquet.aggregatePushdown", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def odd_untied(odd):
    """The odd tables without the ids whose differing log rows tie on id,
    version and run (any of those rows may be current)."""
    out = tempfile.mkdtemp(prefix="tidemark-odd-")
    for path in glob.glob(os.path.join(odd, "*.parquet")):
        if os.path.basename(path) != "visit_log.parquet":
            shutil.copy(path, out)
    src = os.path.join(odd, "visit_log.parquet")
    duckdb.connect().execute(f"""
        COPY (SELECT * FROM read_parquet('{src}') WHERE id NOT IN (
                SELECT id FROM (SELECT DISTINCT * FROM read_parquet('{src}'))
                GROUP BY id, updated_at, _batch HAVING count(*) > 1))
        TO '{out}/visit_log.parquet' (FORMAT PARQUET)""")
    return out
