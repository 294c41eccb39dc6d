order_id, timestamp, customer_id, product_id, category, price, quantity, total_amount,
payment_method, region, city_province, latitude, longitude, delivery_status
