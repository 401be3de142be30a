SELECT TickId, Market, ZoneName, LocalSoldAt AS "LocalTime", hour(LocalSoldAt)::INT AS HourOfDay
FROM local_ticks
