WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT Symbol, BarStart, LogReturn * LogReturn AS Squared,
           row_number() OVER (PARTITION BY Symbol ORDER BY BarStart) AS Number
    FROM minute_returns
),
smoothed AS (
    SELECT Symbol, BarStart, Number, Squared AS Smoothed FROM numbered WHERE Number = 1
    UNION ALL
    SELECT n.Symbol, n.BarStart, n.Number, 0.94 * s.Smoothed + 0.06 * n.Squared
    FROM smoothed s JOIN numbered n ON n.Symbol = s.Symbol AND n.Number = s.Number + 1
)
SELECT Symbol, BarStart, sqrt(Smoothed) AS Volatility FROM smoothed
