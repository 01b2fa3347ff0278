WITH rows_ AS (SELECT DISTINCT order_id, ingested_at, status FROM shop_orders),
steps AS (
    SELECT *, lag(status) OVER w AS from_status, row_number() OVER w AS n FROM rows_ WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
)
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month, from_status, status AS to_status, count(*) AS changes
FROM steps WHERE n > 1 AND status IS DISTINCT FROM from_status GROUP BY ALL
