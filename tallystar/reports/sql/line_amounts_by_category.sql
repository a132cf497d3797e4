SELECT category, amount FROM lines JOIN products USING (product_id)
