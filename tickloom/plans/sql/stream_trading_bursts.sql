WITH gaps AS (
    SELECT *, SoldAt > lag(SoldAt) OVER (PARTITION BY Symbol ORDER BY SoldAt) + INTERVAL 60 SECOND
                  AS AfterGap
    FROM trades
)
SELECT Symbol, min(SoldAt) AS FirstTime, max(SoldAt) AS LastTime, count(*) AS TradeCount,
       sum(Quantity) AS TotalQuantity, max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM (
    SELECT *, count(*) FILTER (AfterGap) OVER (PARTITION BY Symbol ORDER BY SoldAt) AS Burst
    FROM gaps
)
GROUP BY Symbol, Burst
