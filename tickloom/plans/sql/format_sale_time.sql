SELECT TickId,
       t.SaleDateTime // 1000000000 - (t.SaleDateTime % 1000000000 < 0)::INT AS EpochSeconds,
       strftime(timezone('Australia/Sydney', timezone('UTC', SoldAt)), '%Y-%m-%d %H:%M:%S')
           AS SaleDateTime
FROM timed_ticks t
