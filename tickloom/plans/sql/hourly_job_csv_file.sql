SELECT hour(timezone('Australia/Sydney', timezone('UTC', SoldAt)))::INT AS HourOfDay,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM timed_ticks
GROUP BY ALL
