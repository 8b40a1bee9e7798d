"""Bucketed sequence helpers give the same results for any bucket width, including
one bucket per row, where every value crosses bucket edges."""

import pytest
from pyspark.sql import functions as F

from quotestream.operators.cleaning import clean_quotes
from quotestream.operators.sequences import with_ema, with_previous, with_running_max, with_trailing_mean
from quotestream.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of

def bucket(width):
    if width == "one":
        return F.lit(0).cast("bigint")
    if width == "per_second":
        return F.unix_seconds("ts")
    return F.floor(F.unix_seconds("ts") / 86400).cast("bigint")


@pytest.fixture(scope="module")
def quotes(spark, odd):
    return clean_quotes(read_table(spark, odd, "landed_quotes")).select("symbol", "ts", "price").cache()


@pytest.mark.parametrize("width", ["per_second", "per_day"])
def test_previous(spark, quotes, width):
    def run(b):
        return rows_of(with_previous(quotes, ["symbol"], ["ts"], ["price"], b))
    assert_same_rows(run(bucket(width)), run(bucket("one")))


@pytest.mark.parametrize("width", ["per_second", "per_day"])
def test_running_max(spark, quotes, width):
    def run(b):
        return rows_of(with_running_max(quotes, ["symbol"], ["ts"], "price", b, "high_water"))
    assert_same_rows(run(bucket(width)), run(bucket("one")))


@pytest.mark.parametrize("width", ["per_second", "per_day"])
@pytest.mark.parametrize("rows", [1, 3, 20])
def test_trailing_mean(spark, quotes, width, rows):
    def run(b):
        return rows_of(with_trailing_mean(quotes, ["symbol"], ["ts"], "price", rows, b))
    assert_same_rows(run(bucket(width)), run(bucket("one")))


@pytest.mark.parametrize("width", ["per_second", "per_day"])
def test_ema(spark, quotes, width):
    def run(b):
        return rows_of(with_ema(quotes, ["symbol"], ["ts"], "price", 0.1, b))
    assert_same_rows(run(bucket(width)), run(bucket("one")))


@pytest.mark.parametrize("alpha", [0.9, 1.0])
def test_ema_with_a_large_factor(spark, alpha):
    values = [float(n * 7919 % 1000 + 1) for n in range(1000)]
    table = spark.createDataFrame([("a", n, value) for n, value in enumerate(values)], "k string, n long, value double")
    level, expected = values[0], []
    for n, value in enumerate(values):
        level = alpha * value + (1 - alpha) * level
        expected.append(("a", n, value, level))
    assert_same_rows(rows_of(with_ema(table, ["k"], ["n"], "value", alpha, F.lit(0).cast("bigint"))), expected)
