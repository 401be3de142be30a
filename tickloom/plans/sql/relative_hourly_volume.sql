WITH days AS (SELECT DISTINCT Symbol, TradeDate FROM trades),
base_days AS (
    SELECT d.Symbol, d.TradeDate, b.TradeDate AS BaseDate
    FROM days d JOIN days b ON b.Symbol = d.Symbol AND b.TradeDate < d.TradeDate
    QUALIFY row_number() OVER (PARTITION BY d.Symbol, d.TradeDate ORDER BY b.TradeDate DESC) <= 5
),
compared AS (
    SELECT v.Symbol, v.TradeDate, v.HourOfDay, v.TotalQuantity, count(BaseDate)::INT AS BaseDays,
           avg(coalesce(b.TotalQuantity, 0)) FILTER (BaseDate IS NOT NULL) AS UsualQuantity
    FROM hourly_volume v
    LEFT JOIN base_days USING (Symbol, TradeDate)
    LEFT JOIN hourly_volume b
        ON b.Symbol = v.Symbol AND b.TradeDate = BaseDate AND b.HourOfDay = v.HourOfDay
    GROUP BY ALL
)
SELECT *, TotalQuantity / nullif(UsualQuantity, 0) AS RelativeVolume FROM compared
