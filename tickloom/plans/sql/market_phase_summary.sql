SELECT Market, coalesce(Phase, 'outside') AS Phase, count(*) AS TickCount,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM (
    SELECT t.*, (
        SELECT last(p.Phase ORDER BY p.StartsAt, p.PhaseId)
        FROM market_phases p
        WHERE p.Market = t.Market AND p.StartsAt <= t.SoldAt AND t.SoldAt < p.EndsAt
    ) AS Phase
    FROM timed_ticks t
)
GROUP BY ALL
