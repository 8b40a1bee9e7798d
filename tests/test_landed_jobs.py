"""Landed-quote jobs against reference SQL over the same tables."""

import pytest

from quotestream.operators.comparisons import return_correlations
from quotestream.plans import quotes, quotes_sql
from tests.compare import assert_same_rows, duck, duck_rows, rows_of

CASES = {
    "clean_quotes": (quotes.clean_quotes, quotes_sql.CLEAN_QUOTES_SQL),
    "enrich_quotes": (quotes.enrich_quotes, quotes_sql.ENRICH_QUOTES_SQL),
    "daily_bars": (quotes.daily_bars, quotes_sql.DAILY_BARS_SQL),
    "latest_quotes": (quotes.latest_quotes, quotes_sql.LATEST_QUOTES_SQL),
    "price_out_of_day_range": (quotes.price_out_of_day_range, quotes_sql.PRICE_OUT_OF_DAY_RANGE_SQL),
    "day_field_consistency": (quotes.day_field_consistency, quotes_sql.DAY_FIELD_CONSISTENCY_SQL),
    "daily_returns": (quotes.daily_returns, quotes_sql.DAILY_RETURNS_SQL),
    "rolling_volatility": (quotes.rolling_volatility, quotes_sql.ROLLING_VOLATILITY_SQL),
    "quote_price_grid": (quotes.quote_price_grid, quotes_sql.QUOTE_PRICE_GRID_SQL),
    "return_correlations": (quotes.return_correlations, quotes_sql.RETURN_CORRELATIONS_SQL),
    "market_beta": (quotes.market_beta, quotes_sql.MARKET_BETA_SQL),
    "top_movers_daily": (quotes.top_movers_daily, quotes_sql.TOP_MOVERS_DAILY_SQL),
    "moving_average_ticks": (quotes.moving_average_ticks, quotes_sql.MOVING_AVERAGE_TICKS_SQL),
    "price_jumps": (quotes.price_jumps, quotes_sql.PRICE_JUMPS_SQL),
    "quote_gaps": (quotes.quote_gaps, quotes_sql.QUOTE_GAPS_SQL),
    "invalid_quote_reasons": (quotes.invalid_quote_reasons_rows, quotes_sql.INVALID_QUOTE_REASONS_SQL),
    "daily_bars_from_events": (quotes.daily_bars_from_events, quotes_sql.DAILY_BARS_FROM_EVENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, data_dir)), duck_rows(duck(data_dir), sql))


def test_correlations_do_not_depend_on_the_blocks(spark, sf001):
    returns = quotes.daily_returns(spark, sf001)
    assert_same_rows(rows_of(return_correlations(returns, block_symbols=7)), rows_of(return_correlations(returns)))
    assert return_correlations(returns.limit(0)).isEmpty()
