"""Every job with a fixed answer equals its reference SQL run by DuckDB."""

import os

import pytest

from tests.compare import compare, duckdb_over
from tests.oracle_cases import CASES

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duckdb_over(os.path.join(data_dir, f)) for f in FOLDERS if os.path.isdir(os.path.join(data_dir, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    ok, message = compare(job(spark, os.path.join(data_dir, folder)), connections[folder], sql)
    assert ok, message
