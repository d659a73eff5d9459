SELECT country, region, city, postal_code, address FROM newest_customers
UNION SELECT country, region, city, postal_code, address FROM newest_suppliers
UNION SELECT country, region, city, postal_code, address FROM newest_employees
UNION SELECT ship_country, ship_region, ship_city, ship_postal_code, ship_address
      FROM order_headers WHERE ship_country IS NOT NULL
