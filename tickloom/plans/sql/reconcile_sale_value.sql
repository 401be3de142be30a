SELECT Market, TradeDate, count(*) AS TickCount, count(Gap) AS CheckedCount,
       count(*) FILTER (Gap > 1) AS MismatchCount, max(Gap) AS MaxGap
FROM (
    SELECT Market, TradeDate,
           CASE WHEN isfinite(Price) AND isfinite(Quantity) AND isfinite(SaleValue)
               THEN abs(SaleValue - Price * Quantity)
           END AS Gap
    FROM distinct_ticks
)
GROUP BY ALL
