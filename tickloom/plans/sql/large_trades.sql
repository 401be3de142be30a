SELECT TickId, Symbol, Price, Quantity, Threshold, Quantity / SymbolQuantity AS VolumeShare
FROM trades
JOIN (
    SELECT Symbol, sum(Quantity) AS SymbolQuantity,
           list(Quantity ORDER BY Quantity)[(99 * count(*) + 99) // 100] AS Threshold
    FROM trades GROUP BY ALL
) USING (Symbol)
WHERE Quantity > Threshold
