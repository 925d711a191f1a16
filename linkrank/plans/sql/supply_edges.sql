SELECT l_partkey AS src, (SELECT count(*) FROM part) + l_suppkey AS dst, sum(l_quantity) AS weight
FROM lineitem GROUP BY 1, 2
