SELECT Market, isodow(LocalSoldAt)::INT AS Weekday, hour(LocalSoldAt)::INT AS HourOfDay,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM local_ticks
GROUP BY ALL
