SELECT * EXCLUDE (SoldAt, TradeDate, HourOfDay) REPLACE (SoldAt AS SaleDateTime)
FROM timed_ticks
