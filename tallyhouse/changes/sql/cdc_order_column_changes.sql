WITH images AS (
    SELECT start_lsn, seq_val, operation, order_id, coalesce(freight, 0) AS charged,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (start_lsn, seq_val, operation, processed_at)))) AS image
    FROM header_changes
)
SELECT a.start_lsn, a.seq_val, a.order_id,
       [name FOR name IN json_keys(b.image)
        IF (a.image ->> name) IS DISTINCT FROM (b.image ->> name)] AS changed_columns,
       (a.charged - b.charged)::DECIMAL(13, 4) AS freight_change
FROM images a LEFT JOIN images b ON b.start_lsn = a.start_lsn AND b.seq_val = a.seq_val AND b.operation = 3
WHERE a.operation = 4
