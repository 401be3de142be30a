SELECT TickId, Symbol, count(*) OVER past_hour AS TradeCount,
       sum(Quantity) OVER past_hour AS TotalQuantity,
       max(Price) OVER past_hour AS MaxPrice, min(Price) OVER past_hour AS MinPrice
FROM trades
WINDOW past_hour AS (
    PARTITION BY Symbol ORDER BY SaleDateTime::HUGEINT
    RANGE BETWEEN 3599999999999 PRECEDING AND CURRENT ROW
)
