SELECT * FROM dated_orders
