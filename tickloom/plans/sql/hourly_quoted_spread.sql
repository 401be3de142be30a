WITH stood AS (
    SELECT Symbol, 10000 * (AskPrice - BidPrice) / ((AskPrice + BidPrice) / 2) AS Spread,
           (QuoteDateTime % 86400000000000 + 86400000000000) % 86400000000000 AS Since,
           lead(QuoteDateTime) OVER (PARTITION BY Symbol, QuoteDate ORDER BY QuoteDateTime)
               - QuoteDateTime AS Duration
    FROM standing_quotes
),
parts AS (
    SELECT *, least(Since + Duration, (HourOfDay + 1) * 3600000000000)
                  - greatest(Since, HourOfDay * 3600000000000) AS Nanos
    FROM (SELECT *, unnest(range(24))::INT AS HourOfDay FROM stood WHERE Duration IS NOT NULL)
)
SELECT Symbol, HourOfDay, sum(Nanos)::BIGINT AS QuotedNanos,
       sum(Spread * Nanos) / sum(Nanos) AS MeanSpreadBps
FROM parts
WHERE Nanos > 0
GROUP BY ALL
