SELECT hour(SoldAt)::INT AS HourOfDay,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM (FROM timed_ticks UNION ALL BY NAME FROM timed_legacy_ticks)
GROUP BY ALL
