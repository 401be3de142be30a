SELECT ConditionCode, HourOfDay, count(*) AS TickCount,
       sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
       max(Price) AS MaxPrice, min(Price) AS MinPrice
FROM (
    SELECT *, unnest(if(len(list_distinct(Conditions)) > 0, list_distinct(Conditions), [NULL]))
                  AS ConditionCode
    FROM timed_ticks
)
GROUP BY ALL
