-- Seller-mart products with subcategory name.
SELECT p.product_id, p.name, p.product_number, p.color, c.subcategory_name
FROM products p JOIN product_classes c USING (subcategory_id)
