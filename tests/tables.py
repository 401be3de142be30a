"""Helpers for building small test tables. All generated rows are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_CLOCK = pa.timestamp("us")
_MEASURES = {"Price": _NUMBER, "Quantity": _NUMBER, "SaleValue": _NUMBER}

SCHEMAS = {
    "ticks": {
        "TickId": _ID,
        "Symbol": _TEXT,
        "Market": _TEXT,
        "SaleDateTime": _ID,
        **_MEASURES,
        "Aggressor": _TEXT,
        "Conditions": pa.list_(_TEXT),
        "Remark": _TEXT,
        "ReceivedAt": _CLOCK,
        "DeliveryId": _ID,
    },
    "ticks_legacy": {
        "SaleDateTime": _ID,
        **_MEASURES,
        "Symbol": _TEXT,
        "Broker": _TEXT,
    },
    "ticks_text": {"LineId": _ID, "Symbol": _TEXT, "SaleDateTime": _TEXT, **_MEASURES},
    "ticks_typed": {
        "ReportId": _ID,
        "Symbol": _TEXT,
        "SaleDateTime": pa.timestamp("us", "UTC"),
        "Price": pa.decimal128(12, 4),
        "Quantity": pa.int32(),
        "SaleValue": pa.decimal128(18, 2),
        "Brokers": pa.struct({"Buyer": _TEXT, "Seller": _TEXT}),
    },
    "quotes": {
        "QuoteId": _ID,
        "Symbol": _TEXT,
        "QuoteDateTime": _ID,
        **dict.fromkeys(["BidPrice", "AskPrice", "BidSize", "AskSize"], _NUMBER),
    },
    "tick_corrections": {
        "CorrectionId": _ID,
        "TickId": _ID,
        "Kind": _TEXT,
        "IssuedAt": _CLOCK,
        "Symbol": _TEXT,
        "SaleDateTime": _ID,
        **_MEASURES,
        "Reason": _TEXT,
    },
    "deliveries": {
        "DeliveryId": _ID,
        "FileName": _TEXT,
        "CreatedAt": _CLOCK,
        "DeclaredTicks": _ID,
    },
    "tick_receipts": {
        "TickId": _ID,
        "SessionId": _ID,
        "Line": _TEXT,
        "ReceivedAt": _CLOCK,
    },
    "feed_sessions": {"SessionId": _ID, "FirstTickId": _ID, "LastTickId": _ID},
    "instruments": dict.fromkeys(
        ["Symbol", "ListingMarket", "Issuer", "Sector", "Profile"], _TEXT
    ),
    "markets": dict.fromkeys(["Market", "MarketName", "ZoneName"], _TEXT),
    "market_phases": {
        "PhaseId": _ID,
        "Market": _TEXT,
        "TradingDay": pa.date32(),
        "StartsAt": _CLOCK,
        "EndsAt": _CLOCK,
        "Phase": _TEXT,
    },
    "corporate_actions": {
        "ActionId": _ID,
        "Symbol": _TEXT,
        "Kind": _TEXT,
        "EffectiveDate": pa.date32(),
        "Ratio": _NUMBER,
        "NewSymbol": _TEXT,
    },
}

EPOCH = datetime(1970, 1, 1)


def to_epoch_nanos(timestamp: str | int | None) -> int | None:
    """Convert an ISO UTC timestamp to epoch nanoseconds. Return numbers and None unchanged."""
    if not isinstance(timestamp, str):
        return timestamp
    return (
        (datetime.fromisoformat(timestamp) - EPOCH) // timedelta(microseconds=1) * 1000
    )


def tick(
    tick_id: int, timestamp: str | int | None, price=10.0, quantity=1.0, **overrides
) -> dict:
    """Build a valid tick for symbol AAA with no arrival delay, then apply ``overrides``."""
    return {
        "TickId": tick_id,
        "Symbol": "AAA",
        "Market": "M1",
        "SaleDateTime": to_epoch_nanos(timestamp),
        "Price": price,
        "Quantity": quantity,
        "SaleValue": None if None in (price, quantity) else price * quantity,
        "ReceivedAt": EPOCH
        + timedelta(microseconds=(to_epoch_nanos(timestamp) or 0) // 1000),
        "DeliveryId": 1,
    } | overrides


def make_quote(
    quote_id: int, timestamp: str | int | None, bid, ask, **overrides
) -> dict:
    prices = {"BidPrice": bid, "AskPrice": ask, "BidSize": 100.0, "AskSize": 100.0}
    return {
        "QuoteId": quote_id,
        "Symbol": "AAA",
        "QuoteDateTime": to_epoch_nanos(timestamp),
        **prices,
        **overrides,
    }


def make_correction(
    correction_id: int, kind: str, issued_at_iso: str, tick_row: dict
) -> dict:
    """Build a correction record for ``tick_row``."""
    issued_at = datetime.fromisoformat(issued_at_iso)
    return tick_row | {
        "CorrectionId": correction_id,
        "Kind": kind,
        "IssuedAt": issued_at,
    }


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def create_df(
    spark: SparkSession, rows: list[dict], table_name: str = "ticks"
) -> DataFrame:
    table = create_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_file(path: Path, rows: list[dict], table_name: str = "ticks") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table in ``SCHEMAS`` to ``data_dir``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_file(
            data_dir / f"{table_name}.parquet", tables.get(table_name, []), table_name
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns from left to right with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under ``directory``, recursively, to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
