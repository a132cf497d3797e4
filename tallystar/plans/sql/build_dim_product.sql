SELECT product_id, product_name, category, subcategory FROM products
