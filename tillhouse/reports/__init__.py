"""The standard reports on revenue, products, stock, orders and customers."""
