"""Tests for running analyses and models on a lake's silver table."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coinstrata.catalog import QUERIES
from coinstrata.cli import main
from coinstrata.plans.silver_load import load_silver
from coinstrata.sources.datasets import read_bronze
from coinstrata.sources.lake import Lake
from coinstrata.specs import spec_names, spec_sql
from coinstrata.studies import STUDY_NAMES, run_study
from tests.compare import assert_matches_sql, assert_rows

# Sketches and iterative fits depend on how rows are partitioned, so only their keys are compared.
APPROXIMATE_RESULT_KEYS = {
    "approx_daily_quantiles": ["ingestion_date"],
    "coin_segments": ["coin_id"],
    "delisting_risk": ["coin_id"],
    "market_factor_loadings": ["coin_id"],
    "volume_forecast": ["coin_id"],
}


@pytest.fixture(scope="module")
def only_silver(spark, odd_dir, tmp_path_factory):
    """Create a silver-only lake, keeping the bronze history external so studies cannot read it."""
    root = str(tmp_path_factory.mktemp("studied"))
    load_silver(Lake(spark, root, read_bronze(spark, odd_dir)))
    return root


@pytest.fixture(scope="module")
def comparisons(spark, odd_dir, only_silver):
    def compare(name):
        result_df = run_study(spark, only_silver, name)
        if name in spec_names():
            assert_matches_sql(result_df, spec_sql(name), odd_dir)
        else:
            expected_df = QUERIES[name](spark, odd_dir)
            columns = APPROXIMATE_RESULT_KEYS.get(name, expected_df.columns)
            assert result_df.dtypes == expected_df.dtypes
            assert_rows(result_df.select(columns), expected_df.select(columns))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in STUDY_NAMES}


@pytest.mark.parametrize("name", STUDY_NAMES)
def test_study_on_silver_matches_query_on_bronze(comparisons, name):
    comparisons[name].result()


def test_study_runs_from_cli(spark, only_silver, capsys):
    main(["query", "tier_migration", "--root", only_silver], spark)
    assert "Micro Cap" in capsys.readouterr().out


def test_unknown_study_or_missing_lake_raises(spark, only_silver, tmp_path):
    with pytest.raises(ValueError, match="moon_phase"):
        run_study(spark, only_silver, "moon_phase")
    with pytest.raises(FileNotFoundError):
        run_study(spark, str(tmp_path), "tier_migration")
