SELECT TickId, nullif(Symbol, '') AS Symbol, SoldAt AS SaleDateTime, Price, Quantity, SaleValue,
       nullif(Remark, '') AS Remark
FROM timed_ticks
