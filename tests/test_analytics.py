"""Analytics tests on small, hand-computed cases, mostly with parameters the built-in reports do not use."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.tables import (
    create_df,
    to_epoch_nanos,
    make_quote,
    collect_sorted_rows,
    tick,
    write_file,
)
from tickloom import read_ticks
from tickloom.analytics import (
    benchmarks,
    brokers,
    outliers,
    prices,
    quotes,
    volatility,
    volume,
)
from tickloom.analytics.markets import summarize_by_local_time, with_phase
from tickloom.analytics.quality import audit_sale_values
from tickloom.analytics.summaries import summarize_by_date_and_hour
from tickloom.functions.times import DAY, HOUR, MINUTE, SECOND

NINE_AM_NANOS = to_epoch_nanos("2024-10-01 09:00")


def create_phases_df(spark, *phases):
    """Create a calendar for market M1 on 2024-10-01 from (name, start hour, end hour) tuples."""
    rows = [
        {
            "PhaseId": phase_id,
            "Market": "M1",
            "TradingDay": date(2024, 10, 1),
            "Phase": name,
            "StartsAt": datetime(2024, 10, 1, start_hour),
            "EndsAt": datetime(2024, 10, 1, end_hour),
        }
        for phase_id, (name, start_hour, end_hour) in enumerate(phases)
    ]
    return create_df(spark, rows, "market_phases")


def test_time_bars_break_ties_by_id_and_skip_duplicate_and_invalid_ticks(spark):
    ticks = [
        tick(2, NINE_AM_NANOS, 12.0, 3.0),
        tick(1, NINE_AM_NANOS, 8.0),
        tick(3, NINE_AM_NANOS + 15 * MINUTE, 9.0),
    ]
    ticks += [
        ticks[0],
        tick(4, NINE_AM_NANOS, math.nan),
        tick(5, NINE_AM_NANOS, 99.0, 0.0),
    ]
    assert collect_sorted_rows(
        prices.time_bars(create_df(spark, ticks), 15 * MINUTE)
    ) == [
        ("AAA", datetime(2024, 10, 1, 9, 0), 8.0, 12.0, 8.0, 12.0, 2, 4.0, 11.0),
        ("AAA", datetime(2024, 10, 1, 9, 15), 9.0, 9.0, 9.0, 9.0, 1, 1.0, 9.0),
    ]


def test_resampling_forward_fills_empty_intervals_but_not_overnight(spark):
    ticks = [
        tick(1, NINE_AM_NANOS, 8.0),
        tick(2, NINE_AM_NANOS + 2 * HOUR, 9.0),
        tick(3, NINE_AM_NANOS + DAY, 7.0),
    ]
    resampled_rows = collect_sorted_rows(
        prices.resample_trades(create_df(spark, ticks), HOUR)
    )
    assert [(row[1].hour, row[2], row[4]) for row in resampled_rows] == [
        (9, 1, 8.0),
        (10, 0, 8.0),
        (11, 1, 9.0),
        (9, 1, 7.0),
    ]


def test_trailing_window_excludes_start_and_evicts_large_trade_without_precision_loss(
    spark,
):
    ticks = [
        tick(1, 0, 50.0, 1e18),
        tick(2, SECOND - 1),
        tick(3, SECOND),
        tick(4, SECOND, 7.0),
    ]
    assert collect_sorted_rows(
        prices.trailing_summary(create_df(spark, ticks), SECOND).drop("Symbol")
    ) == [
        (1, 1, 1e18, 50.0, 50.0),
        (2, 2, 1e18, 50.0, 10.0),
        (3, 3, 3.0, 10.0, 7.0),
        (4, 3, 3.0, 10.0, 7.0),
    ]


def test_max_drawdown_requires_peak_before_trough(spark):
    ticks = [
        tick(i, NINE_AM_NANOS + i * HOUR, price)
        for i, price in enumerate([1.0, 8.0, 6.0, 20.0, 16.0])
    ]
    (drawdown,) = collect_sorted_rows(
        prices.compute_max_drawdowns(create_df(spark, ticks))
    )
    assert drawdown[2:] == (8.0, 6.0, datetime(2024, 10, 1, 11), 0.25)


def test_computes_vwap_and_twap(spark):
    ticks = [
        tick(1, NINE_AM_NANOS + 20 * MINUTE, 10.0, 1.0),
        tick(2, NINE_AM_NANOS + 50 * MINUTE, 14.0, 3.0),
    ]
    (hourly_row,) = collect_sorted_rows(
        benchmarks.compute_vwap_and_twap(create_df(spark, ticks * 2))
    )
    assert hourly_row == ("AAA", date(2024, 10, 1), 9, 2, 13.0, 11.0)


def test_halt_takes_precedence_over_continuous_phase(spark):
    phases_df = create_phases_df(spark, ("continuous", 9, 12), ("halt", 10, 11))
    ticks_df = create_df(
        spark, [tick(i, NINE_AM_NANOS + i * HOUR - 1) for i in range(5)]
    )
    actual = [
        phase
        for _, phase in collect_sorted_rows(
            with_phase(ticks_df, phases_df).select("TickId", "Phase")
        )
    ]
    assert actual == ["outside", "continuous", "halt", "continuous", "outside"]


def test_closing_price_uses_auction_or_falls_back_to_last_regular_trade(spark):
    phases_df = create_phases_df(
        spark, ("continuous", 9, 10), ("close_auction", 10, 11)
    )
    ticks = [
        tick(1, NINE_AM_NANOS, 5.0),
        tick(2, NINE_AM_NANOS + HOUR, 10.0, 1.0),
        *[tick(3, NINE_AM_NANOS + HOUR, 14.0, 3.0)] * 2,
        tick(4, NINE_AM_NANOS, 6.0, Symbol="BBB"),
        tick(5, NINE_AM_NANOS + 2 * HOUR, 99.0, Symbol="BBB"),
    ]
    closes_df = benchmarks.compute_closing_prices(
        create_df(spark, ticks), phases_df
    ).drop("Market", "TradingDay")
    assert collect_sorted_rows(closes_df) == [
        ("AAA", 13.0, "auction", 4.0),
        ("BBB", 6.0, "last_trade", 0.0),
    ]


def test_historical_utc_offset_with_seconds_splits_minute_across_hours(spark):
    markets_df = create_df(
        spark, [{"Market": "M1", "ZoneName": "Africa/Monrovia"}], "markets"
    )
    ticks_df = create_df(
        spark, [tick(1, "1970-01-01 00:44:29"), tick(2, "1970-01-01 00:44:30")]
    )
    summary_df = summarize_by_local_time(ticks_df, markets_df)
    assert collect_sorted_rows(summary_df.select("Weekday", "HourOfDay")) == [
        (3, 23),
        (4, 0),
    ]


def test_broker_positions_accumulate_and_net_to_zero(spark):
    def make_trade_report(report_id, day, quantity, buyer, seller):
        return {
            "ReportId": report_id,
            "Symbol": "AAA",
            "SaleDateTime": datetime(2024, 10, day),
            "Quantity": quantity,
            "SaleValue": Decimal("0.10") * quantity,
            "Brokers": {"Buyer": buyer, "Seller": seller},
        }

    reports = [
        *[make_trade_report(1, 1, 30, "B1", "B2")] * 2,
        make_trade_report(2, 2, 10, None, "B1"),
    ]
    positions_df = brokers.compute_daily_positions(
        create_df(spark, reports, "ticks_typed")
    )
    assert collect_sorted_rows(
        positions_df.select("Broker", "Position", "NetCash")
    ) == [
        (None, 10, -1),
        ("B1", 20, 1),
        ("B1", 30, -3),
        ("B2", -30, 3),
    ]


def test_block_trades_exclude_quantities_equal_to_threshold(spark):
    ticks = [
        tick(i, NINE_AM_NANOS, quantity=size)
        for i, size in enumerate([1.0, 2.0, 2.0, 2.0, 3.0])
    ]
    block_trades_df = volume.find_block_trades(
        create_df(spark, ticks + ticks[-1:] * 9), Fraction(1, 2)
    )
    assert collect_sorted_rows(block_trades_df) == [(4, "AAA", 10.0, 3.0, 2.0, 0.3)]


def test_execution_cost_horizon_can_use_next_day_midpoint(spark):
    ticks_df = create_df(spark, [tick(1, "2024-10-01 23:30", 101.0)])
    quote_rows = [
        make_quote(1, "2024-10-01 23:00", 99.0, 101.0),
        make_quote(2, "2024-10-02 00:30", 101.0, 103.0),
        make_quote(3, to_epoch_nanos("2024-10-02 00:30") + 1, 1.0, 2.0),
    ]
    cost_df = quotes.compute_execution_cost(
        ticks_df, create_df(spark, quote_rows, "quotes"), horizon=HOUR
    )
    assert collect_sorted_rows(cost_df) == [("M1", 23, 1, 200.0, 400.0)]


@pytest.mark.parametrize("bins", [1, 16_384])
def test_sigma_clipping_iterates_until_convergence(spark, bins):
    price_levels = [10.0] * 30 + [10.0**power for power in range(2, 7)]
    ticks_df = create_df(
        spark, [tick(i, NINE_AM_NANOS, price) for i, price in enumerate(price_levels)]
    )
    (daily_row,) = collect_sorted_rows(
        outliers.compute_sigma_clipped_range(ticks_df, bins=bins)
    )
    assert daily_row[2:] == (30, 5, 5, 10.0, 10.0, 10.0)


def test_sigma_clipping_handles_squared_price_overflow_and_underflow(spark):
    prices_by_symbol = {
        "A": [10.0, 10.5] * 20 + [1e200],
        "B": [1e308, 1e308, 1.1e308, 1.2e308],
        "C": [1e-300, 3e-300] * 20 + [1e-250, 1.0],
    }
    sales = [
        (symbol, price)
        for symbol, symbol_prices in prices_by_symbol.items()
        for price in symbol_prices
    ]
    ticks = [
        tick(i, NINE_AM_NANOS, price, Symbol=symbol)
        for i, (symbol, price) in enumerate(sales)
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            outliers.compute_sigma_clipped_range(create_df(spark, ticks))
        )
    ] == [
        (40, 1, 1, 10.5, 10.0, 10.25),
        (4, 0, 0, 1.2e308, 1e308, pytest.approx(1.075e308)),
        (40, 2, 2, 3e-300, 1e-300, pytest.approx(2e-300, rel=1e-12, abs=0)),
    ]


@pytest.mark.parametrize("decay", [volatility.MIN_DECAY, 0.999])
def test_ewma_volatility_matches_recurrence_across_continuously_traded_days(
    spark, decay
):
    rng = Random(4)
    closes = [100 + rng.random() for _ in range(2 * 1440)]
    ticks_df = create_df(
        spark, [tick(i, i * MINUTE, price) for i, price in enumerate(closes)]
    )
    closes_by_day = closes[:1440], closes[1440:]
    squared_returns = [
        math.log(curr / prev) ** 2
        for day in closes_by_day
        for prev, curr in pairwise(day)
    ]
    variance, expected = squared_returns[0], []
    for squared_return in squared_returns:
        variance = decay * variance + (1 - decay) * squared_return
        expected.append(math.sqrt(variance))
    ewma_rows = collect_sorted_rows(volatility.compute_ewma_volatility(ticks_df, decay))
    assert [row[2] for row in ewma_rows] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "analysis",
    [
        lambda df: prices.resample_trades(df, 7 * MINUTE),
        lambda df: outliers.compute_sigma_clipped_range(df, deviations=1),
        lambda df: volatility.compute_ewma_volatility(df, decay=1),
        lambda df: quotes.compute_execution_cost(df, df, horizon=2 * DAY),
    ],
)
def test_invalid_parameters_raise_value_error(spark, analysis):
    with pytest.raises(ValueError):
        analysis(create_df(spark, []))


@pytest.mark.parametrize(
    "analysis",
    [
        prices.time_bars,
        prices.trailing_summary,
        volume.hourly_volume,
        volatility.realized_volatility,
        summarize_by_date_and_hour,
        audit_sale_values,
    ],
)
def test_decoded_and_raw_ticks_produce_same_results(spark, tmp_path, analysis):
    ticks = [
        tick(i, NINE_AM_NANOS + 7 * i * MINUTE, 10.0 + i % 3) for i in range(20)
    ] + [tick(20, None)]
    decoded_df = read_ticks(spark, write_file(tmp_path / "ticks.parquet", ticks))
    assert_same_rows(analysis(decoded_df), analysis(create_df(spark, ticks)))
