SELECT TickId, Symbol, TradeDate, timezone('UTC', SoldAt) AS SaleDateTime,
       Price, Quantity, SaleValue
FROM timed_ticks
