WITH ${exported_products}
SELECT * FROM exported_products
