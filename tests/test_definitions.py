"""Tests that queries return the same results as their reference SQL."""

import pytest

from quartermark.analytics import backtests, guidance, ownership, sectors
from quartermark.analytics.peers import correlated_peers
from quartermark.cli import catalog
from quartermark.definitions import duckdb_sql
from tests.compare import assert_same_rows, run_reference_query

QUERIES_WITH_REFERENCE_SQL = [
    query for query in catalog().values() if duckdb_sql(query)
]

RANKING_QUERIES = [
    backtests.capped_index_weights,
    backtests.signal_rank_correlations,
    backtests.upside_quintile_backtest,
    guidance.flash_report_accuracy,
    ownership.monthly_dealing_values,
    sectors.sector_relative_ranks,
    sectors.sector_valuation_rollup,
]


@pytest.fixture(scope="module", params=["sample", "hostile", "empty"])
def delivery(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_ranking_matches_reference_sql_when_groups_are_sliced(
    spark, hostile, sliced_ranking, query
):
    assert_same_rows(query(spark, hostile), run_reference_query(query, hostile))


def test_peers_match_reference_sql_when_groups_are_split_into_blocks(spark, hostile):
    result_df = correlated_peers(spark, hostile, block_size=2)
    assert_same_rows(result_df, run_reference_query(correlated_peers, hostile))
