SELECT Symbol,
       last(TickId ORDER BY SaleDateTime, TickId) AS LastTickId, max(SoldAt) AS LastTime,
       last(Price ORDER BY SaleDateTime, TickId) AS LastPrice,
       max(Price) AS DayMaxPrice, min(Price) AS DayMinPrice, sum(Quantity) AS DayQuantity
FROM (SELECT * FROM trades QUALIFY TradeDate = max(TradeDate) OVER (PARTITION BY Symbol))
GROUP BY ALL
