-- Amounts become whole millionths, so that all rounding is integer arithmetic.
WITH exact AS (
    SELECT ticker, year, replace(revenue::VARCHAR, '.', '')::HUGEINT AS r,
           replace(net_income::VARCHAR, '.', '')::HUGEINT AS n,
           1000000000000000000::HUGEINT AS trillion,
           (2000 * abs(n) + abs(r)) // nullif(2 * abs(r), 0) AS tenths
    FROM $yearly_results
)
SELECT ticker, year, coalesce(alias, ticker) AS display_name,
       if(r = 0, '0',
          if(r < 0, '-', '') || format('{:,} T', ((abs(r) + trillion // 2) // trillion)::BIGINT)
       ) AS revenue_label,
       if(n = 0, '0',
          if(n < 0, '-', '') || format('{:,} T', ((abs(n) + trillion // 2) // trillion)::BIGINT)
       ) AS net_income_label,
       if(tenths > 0 AND sign(n) <> sign(r), '-', '') || tenths // 10 || '.' || tenths % 10 || '%'
           AS margin_label
FROM exact LEFT JOIN ticker_aliases USING (ticker)
