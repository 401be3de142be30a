WITH traded AS (
    SELECT Symbol, TradeDate, time_bucket(INTERVAL 5 MINUTE, SoldAt) AS SlotStart,
           count(*) AS Trades, sum(Quantity) AS Volume,
           last(Price ORDER BY SaleDateTime, TickId) AS ClosePrice
    FROM trades GROUP BY ALL
),
grid AS (
    SELECT Symbol, TradeDate,
           unnest(generate_series(min(SlotStart), max(SlotStart), INTERVAL 5 MINUTE)) AS SlotStart
    FROM traded GROUP BY Symbol, TradeDate
)
SELECT Symbol, SlotStart, coalesce(Trades, 0) AS TradeCount, coalesce(Volume, 0) AS TotalQuantity,
       last_value(ClosePrice IGNORE NULLS) OVER (PARTITION BY Symbol, TradeDate ORDER BY SlotStart)
           AS LastPrice
FROM grid LEFT JOIN traded USING (Symbol, TradeDate, SlotStart)
