"""Broker positions, realized profit and risk, computed from off-book trade reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MICROSECOND, epoch_to_date
from tickloom.operators.bars import build_price_bars
from tickloom.operators.cleaning import filter_valid_trades
from tickloom.operators.decode import local_micros
from tickloom.operators.ordered import OrderedGroups, running_last, total
from tickloom.scratch import materialize


def compute_daily_positions(reports: DataFrame) -> DataFrame:
    """Compute buy and sell volume and the cumulative ``Position`` per broker, symbol and UTC date.

    Each ``ReportId`` counts once, and a negative quantity reverses a trade. Unknown brokers are
    grouped under a null ``Broker``, so a symbol's positions always net to zero. ``NetCash`` is
    sale proceeds minus purchase costs, using the reports' exact decimal values.
    """
    trade_date = epoch_to_date(local_micros(reports), MICROSECOND).alias("TradeDate")
    trades = (
        reports.dropna(subset=["Symbol", "SaleDateTime", "Quantity"])
        .select("ReportId", "Symbol", trade_date, "Quantity", "SaleValue", "Brokers.*")
        .distinct()
    )
    sides = trades.selectExpr(
        "Symbol",
        "TradeDate",
        "stack(2, Buyer, Quantity, 0, -SaleValue, Seller, 0, Quantity, SaleValue)"
        " AS (Broker, Bought, Sold, Cash)",
    )
    daily_totals = sides.groupBy("Broker", "Symbol", "TradeDate").agg(
        F.sum("Bought").alias("BoughtQuantity"),
        F.sum("Sold").alias("SoldQuantity"),
        F.sum("Cash").alias("NetCash"),
    )
    cumulative_window = Window.partitionBy("Broker", "Symbol").orderBy("TradeDate")
    net_quantity = F.col("BoughtQuantity") - F.col("SoldQuantity")
    return daily_totals.withColumn(
        "Position", F.sum(net_quantity).over(cumulative_window)
    )


def match_fifo_lots(reports: DataFrame) -> DataFrame:
    """Match buy and sell lots in FIFO order for each broker and symbol.

    Each row holds either the matched quantity and exact realized profit of one buy/sell pair, or
    the open quantity of a lot. Self-trades are excluded.

    Both sides are ordered by cumulative quantity. Each interval between consecutive lot
    boundaries then belongs to the next buy and the next sell, which avoids a range join.
    """
    sides = (
        reports.dropna(subset=["Symbol", "SaleDateTime"])
        .where(
            "Price > 0 AND Quantity > 0 AND Brokers.Buyer IS DISTINCT FROM Brokers.Seller"
        )
        .select(
            *(
                "ReportId",
                "Symbol",
                local_micros(reports).alias("Time"),
                "Price",
                "Quantity",
            ),
            F.expr(
                "stack(2, true, Brokers.Buyer, false, Brokers.Seller) AS (IsBuy, Broker)"
            ),
        )
        .where(F.isnotnull("Broker"))
    )
    position_keys = ["Broker", "Symbol"]
    is_buy = F.col("IsBuy")
    lots = materialize(
        OrderedGroups.of(sides, [*position_keys, "IsBuy"], ["Time", "ReportId"])
        .running({"Through": total(F.col("Quantity"))})
        .rows
    )
    lot = F.struct("ReportId", "Price")
    next_lots = {
        "Buy": running_last(F.when(is_buy, lot)),
        "Sale": running_last(F.when(~is_buy, lot)),
    }
    quantity = F.col("Through") - F.zeroifnull("Before")
    profit = quantity.cast("int") * (F.col("Sale.Price") - F.col("Buy.Price"))
    return (
        OrderedGroups.of(lots, position_keys, ["Through", "IsBuy"])
        .running({"Before": running_last(F.col("Through"))}, inclusive=False)
        .running(next_lots, backwards=True)
        .where(quantity > 0)
        .rows.select(
            *position_keys,
            F.col("Buy.ReportId").alias("BuyReportId"),
            F.col("Sale.ReportId").alias("SellReportId"),
            quantity.alias("Quantity"),
            profit.cast("decimal(28,4)").alias("RealizedProfit"),
        )
    )


def compute_value_at_risk(
    ticks: DataFrame, reports: DataFrame, tail_divisor: int = 100
) -> DataFrame:
    """Compute value at risk for each broker's final positions by historical simulation.

    Every hour with trades is a scenario. Over the worst ``ceil(scenarios / tail_divisor)``,
    ``ValueAtRisk`` is the minimum loss and ``ExpectedShortfall`` is the mean loss. Positions are
    valued at each symbol's last price, and those without a price are excluded.
    """
    hourly_return = (F.col("Close.Price") / F.col("Open.Price") - 1).alias("Move")
    hourly_bars = materialize(
        build_price_bars(filter_valid_trades(ticks), HOUR).select(
            "Symbol", "Bar", "Close.Price", hourly_return
        )
    )
    num_scenarios = hourly_bars.select("Bar").distinct().count()
    tail_size = -(-num_scenarios // tail_divisor)
    positions = (
        reports.where(F.col("Quantity") > 0)
        .select("ReportId", "Symbol", "Quantity", "Brokers.*")
        .distinct()
        .selectExpr(
            "Symbol", "stack(2, Buyer, Quantity, Seller, -Quantity) AS (Broker, Shares)"
        )
        .where(F.isnotnull("Broker"))
        .groupBy("Broker", "Symbol")
        .agg(F.sum("Shares").alias("Shares"))
    )
    last_prices = hourly_bars.groupBy("Symbol").agg(
        F.max_by("Price", "Bar").alias("Price")
    )
    priced_positions = positions.join(last_prices, "Symbol")
    exposures = materialize(
        priced_positions.selectExpr("Broker", "Symbol", "Shares * Price AS Value")
    )
    # Each collected list is bounded by the number of hours. Hours in which none of a broker's
    # symbols moved are omitted here and count as zero loss.
    losses = (
        exposures.join(hourly_bars.where(F.col("Move") != 0), "Symbol")
        .groupBy("Broker", "Bar")
        .agg(F.sum(-F.col("Value") * F.col("Move")).alias("Loss"))
        .groupBy("Broker")
        .agg(F.collect_list("Loss").alias("Losses"))
    )
    loss_array = F.coalesce("Losses", F.array())
    zero_losses = F.array_repeat(
        F.lit(0.0), F.least(F.lit(tail_size), num_scenarios - F.size(loss_array))
    )
    tail_losses = F.slice(
        F.sort_array(F.concat(loss_array, zero_losses), asc=False), 1, tail_size
    )
    shortfall = F.aggregate(
        tail_losses, F.lit(0.0), lambda acc, loss: acc + loss / tail_size
    )
    gross_exposures = exposures.groupBy("Broker").agg(
        F.sum(F.abs("Value")).alias("GrossExposure")
    )
    return gross_exposures.join(losses, "Broker", "left").select(
        *gross_exposures.columns,
        F.array_min(tail_losses).alias("ValueAtRisk"),
        shortfall.alias("ExpectedShortfall"),
    )
