WITH bars AS (
    SELECT Symbol, TradeDate, date_trunc('minute', SoldAt) AS BarStart,
           first(Price ORDER BY SaleDateTime, TickId) AS OpenPrice,
           last(Price ORDER BY SaleDateTime, TickId) AS ClosePrice
    FROM trades GROUP BY ALL
),
histories AS (
    SELECT *, unnest([5, 20, 60]) AS Lookback,
           list(ClosePrice) OVER (
               PARTITION BY Symbol, TradeDate ORDER BY BarStart
               ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING
           ) AS Closes
    FROM bars
),
holdings AS (
    SELECT *, coalesce(last_value(
               CASE WHEN len(Closes) < Lookback THEN NULL
                    WHEN ClosePrice > list_max(Closes[-Lookback:]) THEN 1
                    WHEN ClosePrice < list_min(Closes[-Lookback:]) THEN -1
               END IGNORE NULLS
           ) OVER (
               PARTITION BY Symbol, TradeDate, Lookback ORDER BY BarStart
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS Holding
    FROM histories
),
dealings AS (
    SELECT Symbol, Lookback, OpenPrice AS Price,
           Holding - lag(Holding, 1, 0) OVER (
               PARTITION BY Symbol, TradeDate, Lookback ORDER BY BarStart
           ) AS Shares
    FROM holdings
    UNION ALL
    SELECT Symbol, Lookback, arg_max(ClosePrice, BarStart), -arg_max(Holding, BarStart)
    FROM holdings GROUP BY Symbol, TradeDate, Lookback
)
SELECT Symbol, Lookback, sum(abs(Shares))::BIGINT AS SharesTraded,
       sum(abs(Shares) * Price) AS Turnover,
       -sum(Shares * Price) - 0.0005 * Turnover AS NetProfit
FROM dealings GROUP BY Symbol, Lookback
