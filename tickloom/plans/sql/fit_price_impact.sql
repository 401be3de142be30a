WITH points AS (
    SELECT Symbol,
           (sum(if(Aggressor = 'B', Quantity, 0)) - sum(if(Aggressor = 'S', Quantity, 0)))
               / sum(Quantity) AS x,
           10000 * ln(
               last(Price ORDER BY SaleDateTime, TickId)
               / first(Price ORDER BY SaleDateTime, TickId)
           ) AS y
    FROM trades
    GROUP BY Symbol, TradeDate, HourOfDay
    HAVING count(*) >= 2
)
SELECT Symbol, count(*) AS HourCount,
       CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS Slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS Intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS RSquared
FROM points
GROUP BY ALL
HAVING count(*) >= 10
