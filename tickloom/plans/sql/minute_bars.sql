SELECT Symbol, date_trunc('minute', SoldAt) AS BarStart,
       first(Price ORDER BY SaleDateTime, TickId) AS OpenPrice,
       max(Price) AS MaxPrice, min(Price) AS MinPrice,
       last(Price ORDER BY SaleDateTime, TickId) AS ClosePrice,
       count(*) AS TradeCount, sum(Quantity) AS TotalQuantity,
       sum(Price * Quantity) / sum(Quantity) AS AveragePrice
FROM trades
GROUP BY ALL
