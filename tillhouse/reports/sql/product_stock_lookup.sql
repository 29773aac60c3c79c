SELECT store_id, product_id, quantity FROM stocks WHERE product_id = 1
