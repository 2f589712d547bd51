-- The 100 customers with the highest balances, ties by key.
WITH {decoded_transactions}, ok AS (
    SELECT * FROM v WHERE reason IS NULL
)
, b AS (SELECT customer_key, sum(amount)::BIGINT AS balance, count(*)::BIGINT AS count FROM ok GROUP BY customer_key)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY balance DESC, customer_key)::INTEGER AS rank, customer_key, balance, count FROM b
) WHERE rank <= 100
