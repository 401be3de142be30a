SELECT DeliveryId, DeclaredTicks,
       coalesce(AllRows, 0) AS ReceivedRows, coalesce(Ids, 0) AS ReceivedTicks,
       CASE
           WHEN FileName IS NULL THEN 'unlisted'
           WHEN ReceivedRows = 0 AND DeclaredTicks IS DISTINCT FROM 0 THEN 'lost'
           WHEN DeclaredTicks IS NULL THEN 'undeclared'
           WHEN ReceivedTicks < DeclaredTicks THEN 'short'
           WHEN ReceivedTicks > DeclaredTicks THEN 'excess'
           ELSE 'complete'
       END AS Status
FROM deliveries
FULL JOIN (
    SELECT DeliveryId, count(*) AS AllRows, count(DISTINCT TickId) AS Ids FROM ticks GROUP BY ALL
) USING (DeliveryId)
