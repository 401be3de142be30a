WITH splits AS (
    SELECT Symbol, EffectiveDate, arg_max(Ratio, ActionId) AS Ratio
    FROM corporate_actions
    WHERE Kind = 'SPLIT' AND EffectiveDate IS NOT NULL AND isfinite(Ratio) AND Ratio > 0
    GROUP BY ALL
),
bars AS (
    SELECT Symbol, TradeDate, SplitFactor,
           first(Price ORDER BY SaleDateTime, TickId) / SplitFactor AS OpenPrice,
           max(Price) / SplitFactor AS MaxPrice, min(Price) / SplitFactor AS MinPrice,
           last(Price ORDER BY SaleDateTime, TickId) / SplitFactor AS ClosePrice,
           sum(Quantity) * SplitFactor AS TotalQuantity
    FROM (
        SELECT t.*, coalesce((
            SELECT product(Ratio) FROM splits s
            WHERE s.Symbol = t.Symbol AND s.EffectiveDate > t.TradeDate
        ), 1) AS SplitFactor
        FROM trades t
    )
    GROUP BY Symbol, TradeDate, SplitFactor
)
SELECT *, ClosePrice / lag(ClosePrice) OVER (PARTITION BY Symbol ORDER BY TradeDate) AS CloseRatio
FROM bars
