WITH moves AS (
    SELECT *, nullif(sign(Price - lag(Price) OVER same_day), 0) AS Direction
    FROM quoted_trades
    WINDOW same_day AS (PARTITION BY Symbol, TradeDate ORDER BY SaleDateTime, TickId)
),
sides AS (
    SELECT *, CASE
        WHEN Price >= AskPrice THEN 1
        WHEN Price <= BidPrice THEN -1
        ELSE last_value(Direction IGNORE NULLS)
            OVER (PARTITION BY Symbol, TradeDate ORDER BY SaleDateTime, TickId)
    END AS Side
    FROM moves
)
SELECT Symbol, TradeDate, HourOfDay,
       sum(if(Side = 1, Quantity, 0)) AS BuyQuantity,
       sum(if(Side = -1, Quantity, 0)) AS SellQuantity,
       sum(if(Side IS NULL, Quantity, 0)) AS UnknownQuantity
FROM sides
GROUP BY ALL
