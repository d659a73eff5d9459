-- Each spelling of an address with its normalized fields.
SELECT nullif(trim(nfc_normalize(COLUMNS(* EXCLUDE (characters))), characters), ''),
       [a.country, a.region, a.city, a.postal_code, a.address] AS spelling
FROM distinct_addresses a JOIN white_space ON true
