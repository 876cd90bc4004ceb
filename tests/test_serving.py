import json
from datetime import timedelta

import pytest

from candlemill.operators import coverage
from candlemill.plans.warehouse_sql import StatementError, run_sql
from tests.support import at, table, values

REQUESTS_SCHEMA = (
    "request_id long, symbol string, period string, timeframe string, row_limit int"
)


def bars(symbol, count, **fields):
    return [
        {
            "symbol": symbol,
            "ts": at("2024-01-01") + timedelta(days=n),
            "close": float(n),
            **fields,
        }
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def stored(spark):
    v2_rows = [
        *bars("BOTH", 250, timeframe="daily"),
        *bars("MAIN", 1, timeframe="monthly"),
        *bars("MAIN", 2, timeframe="hourly"),
        *bars("MINUTES", 1, timeframe="1min"),
        {"symbol": "OLD", "timeframe": "daily"},
    ]
    return table(spark, "stock_data_v2", v2_rows), table(
        spark, "stock_data", bars("BOTH", 3) + bars("OLD", 1)
    )


def test_empty_table_reports_zero_count(spark):
    empty_df = table(spark, "stock_data", [])
    assert values(coverage.table_counts({"bars": empty_df})) == [("bars", 0, False)]
    assert values(coverage.data_status(empty_df)) == []


def test_bound_parameters_prevent_sql_injection(spark, stored):
    def count_bars(**parameters):
        statement = (
            "SELECT count(*) AS n FROM bars WHERE symbol = :symbol AND ts >= :since"
        )
        return values(run_sql(spark, statement, {"bars": stored[1]}, parameters), "n")

    assert count_bars(symbol="BOTH", since=at("2024-01-02")) == [2]
    assert count_bars(symbol="x' OR '1' = '1", since=at("2024-01-02")) == [0]
    assert count_bars(symbol="x\\' OR true --", since=at("2024-01-02")) == [0]


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT * FROM nowhere", "nowhere"),
        ("SELECT :unbound", "unbound"),
    ],
)
def test_statement_error_includes_sql_and_reason(spark, statement, reason):
    with pytest.raises(StatementError, match=reason) as exc_info:
        run_sql(spark, statement, {})
    assert statement in str(exc_info.value)
