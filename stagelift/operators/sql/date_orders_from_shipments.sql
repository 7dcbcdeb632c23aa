-- Each order dated from its latest shipment.
SELECT orders.* REPLACE (
    CASE
        WHEN l_orderkey IS NULL THEN o_orderdate
        WHEN shipped > TIMESTAMP '2000-01-29 12:00:00' THEN TIMESTAMP '2000-01-01 00:00:00'
        ELSE shipped
    END AS o_orderdate
)
FROM orders
LEFT JOIN (SELECT l_orderkey, max(l_shipdate) AS shipped FROM lineitem GROUP BY l_orderkey)
    ON o_orderkey = l_orderkey
