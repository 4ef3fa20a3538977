-- Raw rows with their date and amount, each null where the text is none.
SELECT statement_type, ticker, company_name, line_item,
       r.period AS period_text, r.value AS value_text,
       CASE WHEN regexp_matches(r.period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND r.period[:4] <> '0000'
            THEN try_cast(r.period[:10] AS DATE) END AS period,
       CASE WHEN regexp_full_match(r.value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(r.value AS DECIMAL(28, 6)) END AS value,
       coalesce(r.value, '') IN ('', 'NaN') AS is_missing
FROM $raw_rows r
