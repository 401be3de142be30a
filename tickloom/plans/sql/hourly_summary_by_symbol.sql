SELECT Symbol, HourOfDay, count(*) AS TickCount,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice,
       sum(SaleValue) FILTER (Priced) / sum(Quantity) FILTER (Priced) AS AveragePrice
FROM (
    SELECT *,
           isfinite(SaleValue) AND SaleValue > 0 AND isfinite(Quantity) AND Quantity > 0 AS Priced
    FROM timed_ticks
)
GROUP BY ALL
