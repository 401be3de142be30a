SELECT Symbol, hour(BarStart)::INT AS HourOfDay, count(*) AS ReturnCount,
       count(DISTINCT TradeDate) AS DayCount,
       sqrt(sum(LogReturn * LogReturn) / count(DISTINCT TradeDate)) AS Volatility
FROM minute_returns
GROUP BY ALL
