WITH hourly_returns AS (
    SELECT Symbol, Sector, BarStart,
           ln(ClosePrice / lag(ClosePrice) OVER (PARTITION BY Symbol ORDER BY BarStart))
               AS LogReturn
    FROM (
        SELECT Symbol, date_trunc('hour', SoldAt) AS BarStart,
               last(Price ORDER BY SaleDateTime, TickId) AS ClosePrice
        FROM trades GROUP BY ALL
    )
    JOIN instruments USING (Symbol)
    QUALIFY LogReturn IS NOT NULL
),
peers AS (
    SELECT a.Symbol, a.Sector, b.Symbol AS Peer, count(*) AS HourCount,
           corr(a.LogReturn, b.LogReturn) AS Correlation
    FROM hourly_returns a
    JOIN hourly_returns b
        ON a.Sector = b.Sector AND a.BarStart = b.BarStart AND a.Symbol <> b.Symbol
    GROUP BY ALL
    HAVING count(*) >= 10
       AND min(a.LogReturn) < max(a.LogReturn) AND min(b.LogReturn) < max(b.LogReturn)
)
SELECT Symbol, Sector,
       row_number() OVER (PARTITION BY Symbol ORDER BY round(Correlation, 9) DESC, Peer)::INT
           AS PeerRank,
       Peer, HourCount, Correlation
FROM peers
QUALIFY PeerRank <= 3
