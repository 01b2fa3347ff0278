-- Outlier rounds repeated on the unflagged customers until none is new.
WITH RECURSIVE valid AS (
    SELECT o.customer_id, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
rev AS (
    SELECT customer_id, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS total_revenue
    FROM valid WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rounds(r, cap, flagged) AS (
    SELECT 0, CAST('Infinity' AS DOUBLE), 1
    UNION ALL
    SELECT r + 1,
           (SELECT AVG(total_revenue) + 3 * STDDEV_SAMP(total_revenue) FROM rev WHERE total_revenue <= rounds.cap),
           (SELECT COUNT(*) FROM rev
            WHERE total_revenue <= rounds.cap
              AND total_revenue > (SELECT AVG(total_revenue) + 3 * STDDEV_SAMP(total_revenue) FROM rev WHERE total_revenue <= rounds.cap))
    FROM rounds
    WHERE flagged > 0 AND (SELECT COUNT(*) FROM rev WHERE total_revenue <= rounds.cap) >= 2
),
steps AS (SELECT r, cap FROM rounds WHERE r > 0 AND flagged > 0)
SELECT rev.customer_id, rev.total_revenue,
       CAST((SELECT MIN(r) FROM steps WHERE rev.total_revenue > steps.cap) AS INTEGER) AS flagged_round
FROM rev
