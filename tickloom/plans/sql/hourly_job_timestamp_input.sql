SELECT hour(timezone('Australia/Sydney', SaleDateTime))::INT AS HourOfDay,
       sum(SaleValue)::DECIMAL(28, 2) AS TotalSaleValue, sum(Quantity)::BIGINT AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM ticks_typed
GROUP BY ALL
