WITH reports AS (
    SELECT DISTINCT *, timezone('UTC', SaleDateTime)::DATE AS TradeDate
    FROM ticks_typed
    WHERE Symbol IS NOT NULL AND SaleDateTime IS NOT NULL AND Quantity IS NOT NULL
),
sides AS (
    SELECT Brokers.Buyer AS Broker, Symbol, TradeDate, Quantity AS Bought, 0 AS Sold,
           -SaleValue AS Cash
    FROM reports
    UNION ALL
    SELECT Brokers.Seller, Symbol, TradeDate, 0, Quantity, SaleValue FROM reports
)
SELECT Broker, Symbol, TradeDate,
       sum(Bought)::BIGINT AS BoughtQuantity, sum(Sold)::BIGINT AS SoldQuantity,
       sum(Cash)::DECIMAL(28, 2) AS NetCash,
       (sum(sum(Bought) - sum(Sold)) OVER (PARTITION BY Broker, Symbol ORDER BY TradeDate))::BIGINT
           AS Position
FROM sides
GROUP BY Broker, Symbol, TradeDate
