SELECT TickId, Symbol, SaleDateTime, Price, Quantity, SaleValue
FROM corrected_ticks
