SELECT Market, time_bucket(INTERVAL 5 MINUTE, ReceivedAt) - to_minutes(Back) AS WindowStart,
       count(*) AS RowCount, count(*) FILTER (Delay > 1000000) AS LateCount,
       max(Delay) AS MaxDelayMicros
FROM (
    SELECT Market, ReceivedAt, epoch_us(ReceivedAt) - epoch_us(SoldAt) AS Delay,
           unnest([0, 5, 10]) AS Back
    FROM timed_ticks
)
GROUP BY ALL
