SELECT n.customer_id, o.version AS old_version,
       [n.address, n.city, n.region, n.postal_code, n.country] IS DISTINCT FROM
           [o.address, o.city, o.region, o.postal_code, o.country] AS address_changed,
       o.company_name AS old_company_name, n.company_name AS new_company_name,
       o.contact_name AS old_contact_name, n.contact_name AS new_contact_name,
       o.contact_title AS old_contact_title, n.contact_title AS new_contact_title,
       o.phone AS old_phone, n.phone AS new_phone, o.fax AS old_fax, n.fax AS new_fax
FROM customer_versions n JOIN customer_versions o ON o.customer_id = n.customer_id AND o.version = n.version - 1
WHERE n.start_date = (SELECT max(extracted_at) FROM customer_extracts)
ORDER BY n.customer_id LIMIT 10
