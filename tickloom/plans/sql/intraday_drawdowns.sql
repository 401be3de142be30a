SELECT Symbol, TradeDate, PeakPrice, Price AS TroughPrice, SoldAt AS TroughTime,
       1 - Price / PeakPrice AS Drawdown
FROM (
    SELECT *, max(Price) OVER (PARTITION BY Symbol, TradeDate ORDER BY SaleDateTime, TickId)
        AS PeakPrice
    FROM trades
)
QUALIFY row_number() OVER (
    PARTITION BY Symbol, TradeDate ORDER BY Price / PeakPrice, SaleDateTime, TickId
) = 1
