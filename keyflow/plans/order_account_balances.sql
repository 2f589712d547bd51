-- Per customer over orders: count, cents, latest order date and the date of the largest order key.
WITH o AS (
    SELECT o_custkey, o_orderkey, coalesce(round(o_totalprice * 100.0)::BIGINT, 0) AS amount, floor(epoch_us(o_orderdate) / 1000)::BIGINT AS ms
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), b AS (
    SELECT o_custkey, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, max(ms) AS t,
           arg_max(ms, (o_orderkey, ms)) AS lt
    FROM o GROUP BY o_custkey
)
SELECT o_custkey, count, balance,
       strftime(make_timestamp(greatest(t, 0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN greatest(t, 0) % 1000 <> 0 THEN '.' || lpad((greatest(t, 0) % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' AS time, strftime(make_timestamp(greatest(lt, 0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN greatest(lt, 0) % 1000 <> 0 THEN '.' || lpad((greatest(lt, 0) % 1000)::VARCHAR, 3, '0') ELSE '' END || 'Z' AS last_time FROM b
