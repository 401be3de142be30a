SELECT TickId, t.SaleDateTime AS RawTime, SoldAt AS SaleDateTime, Price, Quantity, SaleValue
FROM timed_ticks t
ORDER BY RawTime NULLS LAST, TickId
LIMIT 5
