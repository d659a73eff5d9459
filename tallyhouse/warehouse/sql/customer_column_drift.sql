SELECT extracted_at,
       count(old) FILTER (new IS DISTINCT FROM old) AS changed_customers,
       count(old) FILTER ([address, city, region, postal_code, country] IS DISTINCT FROM
                          [old.address, old.city, old.region, old.postal_code, old.country]) AS geography_changes,
       count(old) FILTER (company_name IS DISTINCT FROM old.company_name) AS company_name_changes,
       count(old) FILTER (contact_name IS DISTINCT FROM old.contact_name) AS contact_name_changes,
       count(old) FILTER (contact_title IS DISTINCT FROM old.contact_title) AS contact_title_changes,
       count(old) FILTER (phone IS DISTINCT FROM old.phone) AS phone_changes,
       count(old) FILTER (fax IS DISTINCT FROM old.fax) AS fax_changes
FROM customer_loads GROUP BY extracted_at
