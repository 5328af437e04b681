-- Reporting views over the stored tables users, products and orders.

-- Spend per stored user, users without orders included: exact total,
-- order rows and the average per order as a double (0 without orders).
-- Orders are summed per user before they meet users.
CREATE OR REPLACE TEMPORARY VIEW users_extended AS
SELECT u.id,
       u.name,
       u.email,
       CAST(COALESCE(t.total_spent, 0) AS DECIMAL(33,2)) AS total_spent,
       CAST(COALESCE(t.order_count, 0) AS BIGINT) AS order_count,
       CASE WHEN t.order_count > 0 THEN CAST(t.total_spent AS DOUBLE) / t.order_count ELSE 0.0 END AS avg_spent
FROM users u
LEFT JOIN (
    SELECT o.user_id, SUM(o.quantity * p.price) AS total_spent, COUNT(*) AS order_count
    FROM orders o
    JOIN products p ON p.id = o.product_id
    GROUP BY o.user_id
) t ON t.user_id = u.id;

-- Priced order lines: each stored order with buyer and product names and
-- the exact line total.
CREATE OR REPLACE TEMPORARY VIEW orders_extended AS
SELECT o.id,
       o.user_id,
       u.name AS user_name,
       o.product_id,
       p.name AS product_name,
       o.quantity,
       CAST(o.quantity * p.price AS DECIMAL(23,2)) AS total_price_per_order
FROM orders o
JOIN users u ON u.id = o.user_id
JOIN products p ON p.id = o.product_id;
