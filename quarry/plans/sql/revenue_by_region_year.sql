-- Net line revenue and distinct orders per customer region and order year.
SELECT r_name AS region,
       CAST(year(o_orderdate) AS INTEGER) AS order_year,
       count(DISTINCT o_orderkey) AS n_orders,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2))
                * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders   ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation   ON c_nationkey = n_nationkey
JOIN region   ON n_regionkey = r_regionkey
GROUP BY 1, 2
