WITH RECURSIVE contacts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM customers
    WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customers
    WHERE length(digits) >= 7
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts
), reached AS (
    SELECT customer_id, customer_id AS origin
    FROM customers
    WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = customer_id
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
