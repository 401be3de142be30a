SELECT Symbol, time_bucket(INTERVAL 5 MINUTE, SoldAt) AS BarStart,
       first(Price ORDER BY SaleDateTime, TickId) AS OpenPrice,
       max(Price) AS MaxPrice, min(Price) AS MinPrice,
       last(Price ORDER BY SaleDateTime, TickId) AS ClosePrice,
       count(*) AS TradeCount, sum(Quantity) AS TotalQuantity
FROM trades
WHERE ReceivedAt <= SoldAt + INTERVAL 10 MINUTE
GROUP BY ALL
