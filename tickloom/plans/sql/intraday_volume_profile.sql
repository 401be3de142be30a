WITH days AS (
    SELECT Symbol, TradeDate, sum(Quantity) AS DayQuantity FROM trades GROUP BY ALL
),
shares AS (
    SELECT Symbol, HourOfDay, count(*) AS DayCount,
           avg(coalesce(TotalQuantity, 0) / DayQuantity) AS MeanShare
    FROM (SELECT *, unnest(range(24))::INT AS HourOfDay FROM days)
    LEFT JOIN hourly_volume USING (Symbol, TradeDate, HourOfDay)
    GROUP BY ALL
)
SELECT *, sum(MeanShare) OVER (PARTITION BY Symbol ORDER BY HourOfDay) AS CumulativeShare
FROM shares
