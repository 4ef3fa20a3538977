-- What the audit searches for, in order.
SELECT unnest(terms) AS term, generate_subscripts(terms, 1) AS term_no
FROM (SELECT ['total revenue', 'net income', 'total assets', 'total liabilities', 'total equity',
              'operating income', 'operating expense'] AS terms)
