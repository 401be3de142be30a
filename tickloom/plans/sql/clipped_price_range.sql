WITH RECURSIVE passes AS (
    SELECT Symbol, TradeDate, list(Price) AS Kept, count(*) AS Trades, 0 AS RoundCount
    FROM trades GROUP BY Symbol, TradeDate
    UNION ALL
    SELECT Symbol, TradeDate, Survivors, Trades, RoundCount + 1
    FROM (
        SELECT *, list_filter(Kept, lambda p: abs(p - Mean) <= 3.001 * Deviation) AS Survivors
        FROM (SELECT *, list_avg(Kept) AS Mean, list_stddev_pop(Kept) AS Deviation FROM passes)
    )
    WHERE list_min(Kept) < list_max(Kept) AND len(Survivors) < len(Kept)
)
SELECT Symbol, TradeDate, len(Kept) AS KeptCount, Trades - len(Kept) AS RemovedCount, RoundCount,
       list_max(Kept) AS MaxPrice, list_min(Kept) AS MinPrice, list_avg(Kept) AS MeanPrice
FROM passes
QUALIFY RoundCount = max(RoundCount) OVER (PARTITION BY Symbol, TradeDate)
