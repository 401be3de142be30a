SELECT TickId, Symbol, Price, list_sort(Neighbours)[(len(Neighbours) + 1) // 2] AS MedianPrice,
       Price / MedianPrice AS PriceRatio
FROM (
    SELECT *, list(Price) OVER (
        PARTITION BY Symbol, TradeDate ORDER BY SaleDateTime, TickId
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW
    ) AS Neighbours
    FROM trades
)
WHERE len(Neighbours) >= 3 AND (PriceRatio > 1.05 OR PriceRatio < 0.95)
