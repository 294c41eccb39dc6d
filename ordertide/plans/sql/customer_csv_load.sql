WITH ${exported_customers}
SELECT * FROM exported_customers
