WITH touched AS (
    SELECT TradeDate, HourOfDay FROM distinct_ticks SEMI JOIN deciding_notices USING (TickId)
    UNION
    SELECT TradeDate, HourOfDay FROM corrected_ticks SEMI JOIN deciding_notices USING (TickId)
),
published AS (
    SELECT TradeDate, HourOfDay, count(*) AS Ticks FROM distinct_ticks GROUP BY ALL
),
restated AS (
    SELECT TradeDate, HourOfDay, count(*) AS Ticks,
           sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
           max(Price) AS MaxPrice, min(Price) AS MinPrice
    FROM corrected_ticks GROUP BY ALL
)
SELECT t.TradeDate, t.HourOfDay,
       coalesce(p.Ticks, 0) AS OldTickCount, coalesce(r.Ticks, 0) AS TickCount,
       TotalSaleValue, TotalQuantity, MaxPrice, MinPrice
FROM touched t
LEFT JOIN published p
    ON t.TradeDate IS NOT DISTINCT FROM p.TradeDate AND t.HourOfDay IS NOT DISTINCT FROM p.HourOfDay
LEFT JOIN restated r
    ON t.TradeDate IS NOT DISTINCT FROM r.TradeDate AND t.HourOfDay IS NOT DISTINCT FROM r.HourOfDay
