WITH RECURSIVE renames AS (
    SELECT Symbol, EffectiveDate, arg_max(NewSymbol, ActionId) AS NewSymbol
    FROM corporate_actions
    WHERE Kind = 'RENAME' AND EffectiveDate IS NOT NULL AND NewSymbol IS NOT NULL
    GROUP BY ALL
),
walk AS (
    SELECT DISTINCT Symbol, TradeDate, Symbol AS Reached, TradeDate AS Since, 0 AS Steps
    FROM timed_ticks
    UNION ALL
    SELECT w.Symbol, w.TradeDate, arg_min(r.NewSymbol, r.EffectiveDate), min(r.EffectiveDate),
           w.Steps + 1
    FROM walk w JOIN renames r ON r.Symbol = w.Reached AND r.EffectiveDate > w.Since
    GROUP BY w.Symbol, w.TradeDate, w.Steps
)
SELECT coalesce(Reached, Symbol) AS CurrentSymbol, HourOfDay, count(*) AS TickCount,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM timed_ticks
LEFT JOIN (
    SELECT Symbol, TradeDate, arg_max(Reached, Steps) AS Reached FROM walk GROUP BY ALL
) USING (Symbol, TradeDate)
GROUP BY ALL
