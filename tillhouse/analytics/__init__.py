"""Sales, fulfilment, inventory, customer and staff analytics."""
