WITH timed_ticks AS (
    SELECT *,
           make_timestamp(SaleDateTime // 1000 - (SaleDateTime % 1000 < 0)::INT) AS SoldAt,
           SoldAt::DATE AS TradeDate,
           hour(SoldAt)::INT AS HourOfDay
    FROM ticks
),
timed_legacy_ticks AS (
    SELECT *, make_timestamp(SaleDateTime // 1000 - (SaleDateTime % 1000 < 0)::INT) AS SoldAt
    FROM ticks_legacy
),
timed_text_ticks AS (
    SELECT *,
           trim(SaleDateTime, ' ') AS Trimmed,
           try_cast(Trimmed AS BIGINT) AS Nanos,
           CASE
               WHEN regexp_full_match(Trimmed, '-?[0-9]+')
                   THEN make_timestamp(Nanos // 1000 - (Nanos % 1000 < 0)::INT)
               WHEN Trimmed NOT LIKE '0000%' AND regexp_full_match(
                   Trimmed,
                   '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
                   || '(Z|[+-]\d\d:\d\d)?'
               ) THEN try_cast(regexp_extract(Trimmed, '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
           END AS SoldAt
    FROM ticks_text
),
local_ticks AS (
    SELECT t.*,
           coalesce(m.ZoneName, 'UTC') AS ZoneName,
           timezone(coalesce(m.ZoneName, 'UTC'), timezone('UTC', SoldAt)) AS LocalSoldAt
    FROM timed_ticks t
    LEFT JOIN (
        SELECT * FROM markets WHERE ZoneName IN (SELECT name FROM pg_timezone_names())
    ) m USING (Market)
),
distinct_ticks AS (
    SELECT DISTINCT ON (TickId) * EXCLUDE (Conditions, Remark) FROM timed_ticks
),
trades AS (
    SELECT * FROM distinct_ticks
    WHERE Symbol IS NOT NULL AND SaleDateTime IS NOT NULL
      AND isfinite(Price) AND Price > 0 AND isfinite(Quantity) AND Quantity > 0
),
hourly_volume AS (
    SELECT Symbol, TradeDate, HourOfDay, sum(Quantity) AS TotalQuantity FROM trades GROUP BY ALL
),
minute_returns AS (
    SELECT Symbol, TradeDate, BarStart,
           ln(ClosePrice / lag(ClosePrice) OVER (PARTITION BY Symbol, TradeDate ORDER BY BarStart))
               AS LogReturn
    FROM (
        SELECT Symbol, TradeDate, date_trunc('minute', SoldAt) AS BarStart,
               last(Price ORDER BY SaleDateTime, TickId) AS ClosePrice
        FROM trades GROUP BY ALL
    )
    QUALIFY LogReturn IS NOT NULL
),
usable_quotes AS (
    SELECT DISTINCT *,
           make_timestamp(QuoteDateTime // 1000 - (QuoteDateTime % 1000 < 0)::INT) AS QuotedAt,
           QuotedAt::DATE AS QuoteDate
    FROM quotes
    WHERE Symbol IS NOT NULL AND QuoteDateTime IS NOT NULL
      AND 0 < BidPrice AND BidPrice < AskPrice AND isfinite(AskPrice)
),
standing_quotes AS (
    SELECT * FROM usable_quotes
    QUALIFY row_number() OVER (PARTITION BY Symbol, QuoteDateTime ORDER BY QuoteId DESC) = 1
),
quoted_trades AS (
    SELECT t.*, q.QuoteId, q.QuoteDateTime, q.BidPrice, q.AskPrice
    FROM trades t
    ASOF LEFT JOIN standing_quotes q
        ON t.Symbol = q.Symbol AND t.TradeDate = q.QuoteDate AND t.SaleDateTime >= q.QuoteDateTime
),
deciding_notices AS (
    SELECT * FROM tick_corrections
    WHERE Kind IN ('AMEND', 'CANCEL')
    QUALIFY row_number() OVER (PARTITION BY TickId ORDER BY IssuedAt DESC, CorrectionId DESC) = 1
),
corrected_ticks AS (
    SELECT *,
           make_timestamp(SaleDateTime // 1000 - (SaleDateTime % 1000 < 0)::INT) AS SoldAt,
           SoldAt::DATE AS TradeDate,
           hour(SoldAt)::INT AS HourOfDay
    FROM (
        SELECT TickId, Symbol, SaleDateTime, Price, Quantity, SaleValue
        FROM distinct_ticks ANTI JOIN deciding_notices USING (TickId)
        UNION ALL
        SELECT TickId, Symbol, SaleDateTime, Price, Quantity, SaleValue
        FROM deciding_notices WHERE Kind = 'AMEND'
    )
)
