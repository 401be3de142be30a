WITH RECURSIVE daily_returns AS (
    SELECT Symbol, TradeDate,
           ln(Closing / lag(Closing) OVER (PARTITION BY Symbol ORDER BY TradeDate)) AS LogReturn
    FROM (
        SELECT Symbol, TradeDate, last(Price ORDER BY SaleDateTime, TickId) AS Closing
        FROM trades GROUP BY ALL
    )
    QUALIFY LogReturn IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.Symbol AS SymbolA, b.Symbol AS SymbolB
    FROM daily_returns a JOIN daily_returns b ON a.TradeDate = b.TradeDate AND a.Symbol <> b.Symbol
    GROUP BY ALL
    HAVING count(*) >= 10 AND corr(a.LogReturn, b.LogReturn) >= 0.8
       AND min(a.LogReturn) < max(a.LogReturn) AND min(b.LogReturn) < max(b.LogReturn)
),
reach AS (
    SELECT Symbol, Symbol AS Reached FROM trades
    UNION
    SELECT Symbol, SymbolB FROM reach JOIN links ON Reached = SymbolA
)
SELECT *, count(*) OVER (PARTITION BY GroupSymbol) AS GroupSize
FROM (SELECT Symbol, min(Reached) AS GroupSymbol FROM reach GROUP BY ALL)
