-- Every order with its customer's name and segment when outside MACHINERY.
SELECT o.o_orderkey, o.o_custkey, c.c_name, c.c_mktsegment
FROM orders o LEFT JOIN (
    SELECT * FROM customer WHERE c_mktsegment IS NULL OR c_mktsegment <> 'MACHINERY'
) c ON o.o_custkey = c.c_custkey
WHERE o.o_custkey IS NOT NULL
