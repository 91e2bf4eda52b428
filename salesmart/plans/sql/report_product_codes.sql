-- Short product codes for suppliers whose names have one or two blanks.
SELECT product_id, name AS product_name, supplier_name, units_in_stock,
       left(name, 2) || '/' || substring(supplier_name, instr(supplier_name, ' ') + 1, 2)
       || CASE WHEN length(CAST(product_id AS VARCHAR)) = 1 THEN CAST(product_id AS VARCHAR) || 'a'
               ELSE reverse(CAST(product_id AS VARCHAR)) END AS code
FROM products
WHERE supplier_name IS NOT NULL
  AND length(rtrim(supplier_name)) - length(replace(rtrim(supplier_name), ' ', '')) IN (1, 2)
