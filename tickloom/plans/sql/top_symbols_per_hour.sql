SELECT TradeDate, HourOfDay,
       row_number() OVER (same_hour ORDER BY TotalQuantity DESC, Symbol)::INT AS Place,
       Symbol, TotalQuantity, TotalQuantity / sum(TotalQuantity) OVER same_hour AS VolumeShare
FROM hourly_volume
WINDOW same_hour AS (PARTITION BY TradeDate, HourOfDay)
QUALIFY Place <= 10
