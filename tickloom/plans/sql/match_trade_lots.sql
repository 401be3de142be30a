WITH lots AS (
    SELECT *, sum(Quantity) OVER (
               PARTITION BY Broker, Symbol, IsBuy ORDER BY SaleDateTime, ReportId
           ) AS Through,
           Through - Quantity AS Before
    FROM (
        SELECT *, unnest([Brokers.Buyer, Brokers.Seller]) AS Broker, unnest([true, false]) AS IsBuy
        FROM (SELECT DISTINCT * FROM ticks_typed)
        WHERE Symbol IS NOT NULL AND SaleDateTime IS NOT NULL AND Price > 0 AND Quantity > 0
          AND Brokers.Buyer IS DISTINCT FROM Brokers.Seller
    )
    WHERE Broker IS NOT NULL
),
matches AS (
    SELECT b.Broker, b.Symbol, b.ReportId AS BuyReportId, s.ReportId AS SellReportId,
           (least(b.Through, s.Through) - greatest(b.Before, s.Before))::BIGINT AS Shares,
           (Shares * (s.Price - b.Price))::DECIMAL(28, 4) AS RealizedProfit
    FROM lots b JOIN lots s USING (Broker, Symbol)
    WHERE b.IsBuy AND NOT s.IsBuy AND Shares > 0
)
SELECT Broker, Symbol, BuyReportId, SellReportId, Shares AS Quantity, RealizedProfit FROM matches
UNION ALL
SELECT * FROM (
    SELECT Broker, Symbol, if(IsBuy, ReportId, NULL), if(IsBuy, NULL, ReportId),
           Quantity - (
               SELECT coalesce(sum(Shares), 0)::BIGINT FROM matches m
               WHERE m.Broker = lots.Broker AND lots.ReportId IN (BuyReportId, SellReportId)
           ) AS Unmatched,
           NULL::DECIMAL(28, 4)
    FROM lots
)
WHERE Unmatched > 0
