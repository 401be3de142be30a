SELECT Symbol, TradeDate, HourOfDay, count(*) AS TradeCount,
       sum(Price * Quantity) / sum(Quantity) AS VolumeWeightedPrice,
       sum(Price * Standing) / sum(Standing) AS TimeWeightedPrice
FROM (
    SELECT *, coalesce(
        lead(SaleDateTime) OVER (
            PARTITION BY Symbol, TradeDate, HourOfDay ORDER BY SaleDateTime, TickId
        ),
        epoch_us(date_trunc('hour', SoldAt) + INTERVAL 1 HOUR)::HUGEINT * 1000
    ) - SaleDateTime AS Standing
    FROM trades
)
GROUP BY ALL
