SELECT *, (assets - liabilities - equity)::DECIMAL(38, 6) AS difference,
       abs(difference)::DOUBLE / nullif(abs(assets), 0)::DOUBLE AS relative_gap,
       CASE WHEN difference = 0 THEN 'balanced' WHEN difference <> 0 THEN 'unbalanced'
            ELSE 'incomplete' END AS status
FROM $balance_sheets
