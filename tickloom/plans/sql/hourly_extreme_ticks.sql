SELECT Symbol, HourOfDay,
       max(Price) AS MaxPrice,
       first(TickId ORDER BY Price DESC, SaleDateTime, TickId) AS MaxTickId,
       first(SoldAt ORDER BY Price DESC, SaleDateTime, TickId) AS MaxTime,
       min(Price) AS MinPrice,
       first(TickId ORDER BY Price, SaleDateTime, TickId) AS MinTickId,
       first(SoldAt ORDER BY Price, SaleDateTime, TickId) AS MinTime
FROM trades
GROUP BY ALL
