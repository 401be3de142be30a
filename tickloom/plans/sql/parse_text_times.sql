SELECT LineId, SoldAt AS SaleDateTime, hour(SoldAt)::INT AS HourOfDay
FROM timed_text_ticks
