-- Orders loaded per ingestion day and status, and how many arrived more than a day late.
SELECT CAST(ingested_at AS DATE) AS ingest_day, status,
       count(*) AS n_loaded,
       count(*) FILTER (WHERE CAST(epoch_us(ingested_at) - epoch_us(order_ts) AS DOUBLE)
                              / CAST(3600000000 AS DOUBLE) > 24) AS n_late,
       CAST(count(*) FILTER (WHERE CAST(epoch_us(ingested_at) - epoch_us(order_ts) AS DOUBLE)
                                   / CAST(3600000000 AS DOUBLE) > 24) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS late_share
FROM order_headers
GROUP BY 1, 2
