WITH bounds AS (
    SELECT SessionId,
           coalesce(FirstTickId, Lowest)::HUGEINT AS FirstId,
           coalesce(LastTickId, Highest)::HUGEINT AS LastId
    FROM feed_sessions
    FULL JOIN (
        SELECT SessionId, min(TickId) AS Lowest, max(TickId) AS Highest
        FROM tick_receipts GROUP BY ALL
    ) USING (SessionId)
    WHERE FirstId <= LastId
),
posts AS (
    SELECT SessionId, TickId::HUGEINT AS Id
    FROM tick_receipts JOIN bounds USING (SessionId)
    WHERE TickId BETWEEN FirstId AND LastId
    UNION
    SELECT SessionId, unnest([FirstId - 1, LastId + 1]) FROM bounds
)
SELECT SessionId, (Previous + 1)::BIGINT AS FromTickId, (Id - 1)::BIGINT AS ToTickId,
       try_cast(Id - Previous - 1 AS BIGINT) AS MissingCount
FROM (SELECT *, lag(Id) OVER (PARTITION BY SessionId ORDER BY Id) AS Previous FROM posts)
WHERE Id - Previous > 1
