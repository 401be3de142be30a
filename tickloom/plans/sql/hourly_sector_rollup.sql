SELECT ['sector_hour', 'sector', 'hour', 'total'][grouping(Sector, HourOfDay) + 1] AS "Level",
       Sector, HourOfDay, count(*) AS TickCount,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM timed_ticks LEFT JOIN instruments USING (Symbol)
GROUP BY CUBE (Sector, HourOfDay)
HAVING count(*) > 0
