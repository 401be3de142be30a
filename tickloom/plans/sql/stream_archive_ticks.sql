SELECT TickId, Symbol, TradeDate, SoldAt AS SaleDateTime, Price, Quantity, SaleValue
FROM distinct_ticks
