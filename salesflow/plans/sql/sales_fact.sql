-- The sales fact from the raw tables: cleaned customers (one per normalised
-- tax id), non-cancelled orders, products and items, inner-joined.
WITH cust_typed AS (
    SELECT customer_id,
           CASE WHEN length(regexp_replace(tax_id, '[^0-9]', '', 'g')) >= 14
                THEN left(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14)
                ELSE lpad(regexp_replace(tax_id, '[^0-9]', '', 'g'), 14, '0') END AS tax_id,
           array_to_string(list_transform(
               string_split(regexp_replace(trim(customer_name), ' +', ' ', 'g'), ' '),
               lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS customer_name,
           segment, city, state,
           COALESCE(CASE WHEN regexp_matches(registered_on, '^\d{4}-\d{2}-\d{2}$')
                         THEN try_strptime(registered_on, '%Y-%m-%d')::DATE END,
                    CASE WHEN regexp_matches(registered_on, '^\d{2}/\d{2}/\d{4}$')
                         THEN try_strptime(registered_on, '%d/%m/%Y')::DATE END) AS registered_on
    FROM crm_customers
),
customers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tax_id
                                     ORDER BY registered_on ASC NULLS FIRST, customer_id) AS rn
        FROM cust_typed) WHERE rn = 1
),
orders AS (
    SELECT order_id, customer_id, seller_id, channel,
           COALESCE(CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}$')
                         THEN try_strptime(order_date, '%Y-%m-%d')::DATE END,
                    CASE WHEN regexp_matches(order_date, '^\d{2}/\d{2}/\d{4}$')
                         THEN try_strptime(order_date, '%d/%m/%Y')::DATE END) AS order_date
    FROM erp_orders WHERE status <> 'cancelled'
),
fact AS (
    SELECT i.item_id, o.order_id, o.customer_id, o.seller_id, i.sku, o.order_date,
           CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
           o.channel, c.customer_name, c.segment, c.city, p.category, p.brand, p.scent_family,
           CAST(i.quantity AS INTEGER) AS quantity, CAST(i.unit_price AS DECIMAL(18,2)) AS unit_price,
           CAST(i.quantity AS INTEGER) < 0 AS is_return,
           CAST(i.gross_amount AS DECIMAL(18,2)) AS revenue,
           CAST(CAST(i.quantity AS INTEGER) * CAST(p.unit_cost AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS cost,
           CAST(CAST(i.gross_amount AS DECIMAL(18,2))
                - CAST(i.quantity AS INTEGER) * CAST(p.unit_cost AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS margin
    FROM erp_order_items i
    JOIN erp_products p ON p.sku = i.sku
    JOIN orders o ON o.order_id = i.order_id
    JOIN customers c ON c.customer_id = o.customer_id
)
