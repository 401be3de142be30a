SELECT Symbol, TradeDate, HourOfDay, count(*) AS TickCount,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM timed_ticks
GROUP BY ALL
