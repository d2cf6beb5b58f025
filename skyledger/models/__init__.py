"""Statistical models. Each is fitted from Spark aggregates and applied as a column expression."""
