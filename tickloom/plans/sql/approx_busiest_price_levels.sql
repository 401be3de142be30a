SELECT Symbol, Price, count(*) AS EstimatedRows, (sum(count(*)) OVER ())::BIGINT AS TotalRows
FROM ticks
WHERE Symbol IS NOT NULL AND isfinite(Price) AND Price > 0
GROUP BY Symbol, Price
QUALIFY EstimatedRows * 2000 >= TotalRows
