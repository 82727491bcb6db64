SELECT channel, count(*) AS applications, count(user_id) AS with_user_id, count(product_code) AS with_product_code,
       count(state) AS with_state, count(credit_type) AS with_credit_type, count(created_at) AS with_created_at
FROM credit_applications
GROUP BY channel
