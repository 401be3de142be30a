SELECT ReceivedAt::DATE AS ReceivedDate, Measure, count(*) AS RowCount,
       count(*) FILTER (Amount IS NULL) AS NullCount,
       count(*) FILTER (NOT isfinite(Amount)) AS NonFiniteCount,
       count(*) FILTER (isfinite(Amount) AND Amount <= 0) AS NonPositiveCount,
       count(DISTINCT Amount) FILTER (isfinite(Amount)) AS DistinctCount,
       min(Amount) FILTER (isfinite(Amount)) AS "MinValue",
       max(Amount) FILTER (isfinite(Amount)) AS "MaxValue"
FROM ticks UNPIVOT INCLUDE NULLS (Amount FOR Measure IN (Price, Quantity, SaleValue))
GROUP BY ALL
