WITH RECURSIVE pairs AS MATERIALIZED $similar_pairs,
links AS (
    SELECT ticker_a AS here, ticker_b AS there FROM pairs
    UNION ALL SELECT ticker_b, ticker_a FROM pairs
),
reach(ticker, reached) AS (
    SELECT DISTINCT ticker, ticker FROM financial_statements
    UNION SELECT ticker, there FROM reach JOIN links ON reached = here
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
