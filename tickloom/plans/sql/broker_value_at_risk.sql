WITH moves AS (
    SELECT Symbol, date_trunc('hour', SoldAt) AS Scenario,
           last(Price ORDER BY SaleDateTime, TickId) AS ClosePrice,
           ClosePrice / first(Price ORDER BY SaleDateTime, TickId) - 1 AS Move
    FROM trades GROUP BY Symbol, Scenario
),
exposures AS (
    SELECT Broker, Symbol, sum(Shares) * LastPrice AS Exposure
    FROM (
        SELECT Symbol, unnest([Brokers.Buyer, Brokers.Seller]) AS Broker,
               unnest([Quantity, -Quantity]) AS Shares
        FROM (SELECT DISTINCT * FROM ticks_typed WHERE Quantity > 0)
    )
    JOIN (SELECT Symbol, arg_max(ClosePrice, Scenario) AS LastPrice FROM moves GROUP BY ALL)
        USING (Symbol)
    WHERE Broker IS NOT NULL
    GROUP BY Broker, Symbol, LastPrice
),
losses AS (
    SELECT Broker, sum(abs(Exposure)) AS Gross, -sum(Exposure * coalesce(Move, 0)) AS Loss
    FROM exposures
    CROSS JOIN (SELECT DISTINCT Scenario FROM moves)
    LEFT JOIN moves USING (Symbol, Scenario)
    GROUP BY Broker, Scenario
    QUALIFY row_number() OVER (PARTITION BY Broker ORDER BY Loss DESC)
        <= ceil(count(*) OVER (PARTITION BY Broker) / 100)
)
SELECT Broker, max(Gross) AS GrossExposure, min(Loss) AS ValueAtRisk, avg(Loss) AS ExpectedShortfall
FROM losses GROUP BY ALL
