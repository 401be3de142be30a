SELECT HourOfDay, count(*) AS TickCount, sum(Copies - 1)::BIGINT AS DroppedRows,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM distinct_ticks
JOIN (SELECT TickId, count(*) AS Copies FROM ticks GROUP BY ALL) USING (TickId)
GROUP BY ALL
