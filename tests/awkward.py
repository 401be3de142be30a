"""Generate an edge-case dataset with ties, boundary values, duplicates, nulls and extreme values.

All data here, including the malformed text, is synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from random import Random

from tests.tables import to_epoch_nanos, make_correction, make_quote, tick
from tickloom.functions.times import DAY, HOUR, MINUTE, SECOND

# DST starts in Sydney on the second day and ends in the session time zone on the last day.
START_DATE = datetime(2024, 10, 4)
DAY_OFFSETS = [*range(14), 21, 22, 30]

SYMBOLS = ["AAA", "BBB", "CCC", "Ünï", "😀", "￮"]
EDGE_CASE_SYMBOLS = [None, "", "aaa", " AAA", 'A,"B']
EDGE_CASE_MARKETS = [None, "", "syd", "a/b=c"]
EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -5.0, nan, inf, -inf, 1e-3, 1e6]
EDGE_CASE_TIMES = [None, 0, -1, -HOUR, -DAY - 1, 1_728_000_000_000, 2**63 - 1, -(2**63)]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#é😀",
    "NaN",
]
ZONES = {
    "SYD": "Australia/Sydney",
    "KTM": "Asia/Kathmandu",
    "LAX": "America/Los_Angeles",
    "NONE": None,
    "BAD": "Mars/Olympus",
    "OFF": "+10:00",
}
SESSION_BOUNDS = [
    *((first, last) for first in (-99, None) for last in (200, None)),
    *((5, 4), (300, 300), (-(2**63), 2**63 - 1)),
]
TIMESTAMP_STRINGS = [
    "2024-10-06 02:30:00",
    "2024-03-10 02:30:00",
    " 2024-10-06T23:59:59.999999999Z ",
    "2024-10-06 12:00:00.5-03:30",
    "1723629599999999999",
    "-1",
    "007",
    "9223372036854775808",
    "2024-02-30 10:00:00",
    "2024-10-06 24:00:00",
    "2024-10-06 23:59:60",
    "2024-10-06 10:00:00.1234567890",
    "2024-10-06 10:00:00\n",
    "2024-10-06",
    "06/10/2024 10:00:00",
    "+5",
    "١٢٣",
    "",
    None,
]


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.04):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def symbol(self) -> str | None:
        return self.mostly(self.choice(["AAA", "AAA", *SYMBOLS]), EDGE_CASE_SYMBOLS)

    def time(self) -> int | None:
        """Return a timestamp, usually within 1 ns of a boundary so that exact ties are common."""
        base_offset = (
            self.choice(DAY_OFFSETS) * DAY + self.choice([0, 1, 15, 16, 24]) * HOUR
        )
        minute_offset = self.choice([-5 * MINUTE, -MINUTE, 0, 0, MINUTE, 5 * MINUTE])
        jitter = self.choice([-1, 0, 0, 1, 1000, self.randrange(90 * SECOND)])
        return self.mostly(
            to_epoch_nanos(START_DATE.isoformat())
            + base_offset
            + minute_offset
            + jitter,
            EDGE_CASE_TIMES,
        )

    def price(self) -> float:
        return self.mostly(self.randrange(395, 406) / 4, [50.0, 104.0, 300.0])

    def tick(self, tick_id: int) -> dict:
        row = tick(
            tick_id,
            self.time(),
            self.mostly(self.price(), EDGE_CASE_NUMBERS, 0.02),
            self.mostly(self.randrange(1, 400) / 2, EDGE_CASE_NUMBERS[:4], 0.02),
            Symbol=self.symbol(),
            Market=self.mostly(
                self.choice(["SYD", "LAX"]), [*ZONES, *EDGE_CASE_MARKETS], 0.02
            ),
            Aggressor=self.choice(["B", "S", "B", "S", "U", "b", None]),
            Conditions=self.choice(
                [None, [], [None], ["X"], ["X", "X", "x"], ["Y", None, "X"]]
            ),
            Remark=self.mostly(None, EDGE_CASE_STRINGS),
            DeliveryId=self.randrange(12),
        )
        row["SaleValue"] = self.mostly(row["SaleValue"], [None, 0.0, 12.0])
        row["ReceivedAt"] += timedelta(
            seconds=self.mostly(1, [-1, 2, 600, 601, 300_000], 0.2)
        )
        return row

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        return self.sample(with_duplicates, len(with_duplicates))


def generate_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tick_ids = [-(2**63), -65, -64, -1, *rng.sample(range(size + 200), size), 2**63 - 1]
    ticks = [rng.tick(tick_id) for tick_id in tick_ids]
    received_counts = [
        sum(row["DeliveryId"] == delivery_id for row in ticks)
        for delivery_id in range(15)
    ]
    return {
        "ticks": rng.with_copies(ticks),
        "ticks_legacy": rng.with_copies(
            [rng.tick(0) | {"Broker": "B1"} for _ in range(100)]
        ),
        "ticks_text": [
            rng.tick(0) | {"LineId": line_id, "SaleDateTime": text}
            for line_id, text in enumerate(TIMESTAMP_STRINGS * 3)
        ],
        "ticks_typed": rng.with_copies(
            [_generate_typed_tick(rng, i) for i in range(200)]
        ),
        "quotes": rng.with_copies([_generate_quote(rng, i) for i in range(size)]),
        "tick_corrections": rng.with_copies(
            [_generate_correction(rng, i) for i in range(150)]
        ),
        "deliveries": [
            {
                "DeliveryId": delivery_id,
                "FileName": "ticks",
                "CreatedAt": START_DATE,
                "DeclaredTicks": [None, count, count + 1, count - 1][delivery_id % 4],
            }
            for delivery_id, count in list(enumerate(received_counts))[1:]
        ],
        "tick_receipts": rng.with_copies(
            [
                {"TickId": tick_id, "SessionId": session_id}
                for session_id in range(-1, 7)
                for tick_id in [tick_ids[0], *range(-70, 260), tick_ids[-1]]
                if rng.random() < 0.9 or 0 <= tick_id < 130
            ]
        ),
        "feed_sessions": [
            {"SessionId": session_id, "FirstTickId": first, "LastTickId": last}
            for session_id, (first, last) in enumerate(SESSION_BOUNDS * 2)
        ],
        "instruments": [
            {"Symbol": symbol, "Sector": None if symbol == "CCC" else "Mining"}
            for symbol in [*SYMBOLS, "IDLE"]
        ],
        "markets": [
            {"Market": market, "ZoneName": zone} for market, zone in ZONES.items()
        ],
        "market_phases": [_generate_phase(rng, i) for i in range(120)],
        "corporate_actions": [_generate_corporate_action(rng, i) for i in range(80)],
    }


def _generate_quote(rng: _RandomDataGenerator, quote_id: int) -> dict:
    bid = rng.price()
    ask = bid + rng.mostly(rng.choice([0.25, 0.5, 1.0]), [0.0, -0.25])
    prices = rng.mostly(bid, EDGE_CASE_NUMBERS), rng.mostly(ask, EDGE_CASE_NUMBERS)
    return make_quote(quote_id, rng.time(), *prices, Symbol=rng.symbol())


def _generate_typed_tick(rng: _RandomDataGenerator, report_id: int) -> dict:
    timestamp_ns = rng.time()
    brokers = {
        side: rng.choice(["B1", "B2", "B3", None]) for side in ("Buyer", "Seller")
    }
    return {
        "ReportId": report_id,
        "Symbol": rng.symbol(),
        "SaleDateTime": (
            None
            if timestamp_ns is None
            else min(timestamp_ns, to_epoch_nanos("2030-01-01")) // 1000
        ),
        "Price": rng.mostly(
            Decimal(rng.randrange(10**12)) / 10**4, [None, Decimal("0.0001")]
        ),
        "Quantity": rng.mostly(2**31 - 1, [None, -7, 0], 0.3),
        "SaleValue": rng.mostly(Decimal(rng.randrange(10**18)) / 100, [None]),
        "Brokers": rng.mostly(brokers, [None]),
    }


def _generate_correction(rng: _RandomDataGenerator, correction_id: int) -> dict:
    kind = rng.choice(["AMEND", "AMEND", "CANCEL", "REVIEW", "amend"])
    issued_at = START_DATE + timedelta(days=rng.choice([0, 7, 20]))
    return make_correction(
        correction_id, kind, issued_at.isoformat(), rng.tick(rng.randrange(-10, 60))
    )


def _generate_phase(rng: _RandomDataGenerator, phase_id: int) -> dict:
    start = START_DATE + timedelta(
        days=rng.choice(DAY_OFFSETS), hours=rng.choice([0, 1, 15, 16, 23])
    )
    return {
        "PhaseId": phase_id,
        "Market": rng.choice(["SYD", "LAX"]),
        "TradingDay": start.date(),
        "StartsAt": start,
        "EndsAt": start + timedelta(minutes=rng.choice([-5, 0, 1, 5, 60, 600, 4000])),
        "Phase": rng.choice(["continuous", "halt", "open_auction", "outside"]),
    }


def _generate_corporate_action(rng: _RandomDataGenerator, action_id: int) -> dict:
    return {
        "ActionId": action_id,
        "Symbol": rng.choice(SYMBOLS),
        "Kind": rng.choice(["SPLIT", "RENAME", "RENAME", "DIVIDEND", "split"]),
        "EffectiveDate": rng.mostly(date(2024, 10, rng.randrange(4, 16)), [None]),
        "Ratio": rng.mostly(rng.choice([0.1, 2.0, 3.0]), EDGE_CASE_NUMBERS[:7], 0.2),
        "NewSymbol": rng.mostly(rng.choice(SYMBOLS), [None, "NEW"], 0.2),
    }
