SELECT TickId, Symbol, TradeDate, count(*) OVER so_far AS TradeNumber,
       sum(Quantity) OVER so_far AS TotalQuantity,
       sum(Price * Quantity) OVER so_far / sum(Quantity) OVER so_far AS AveragePrice,
       max(Price) OVER so_far AS MaxPrice, min(Price) OVER so_far AS MinPrice
FROM trades
WINDOW so_far AS (PARTITION BY Symbol, TradeDate ORDER BY SaleDateTime, TickId)
