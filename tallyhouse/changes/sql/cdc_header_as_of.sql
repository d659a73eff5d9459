SELECT l.start_lsn, l.seq_val, l.operation, l.order_id, l.product_id,
       CASE WHEN h.order_id IS NULL THEN 'none'
            WHEN h.start_lsn || h.seq_val <= l.start_lsn || l.seq_val THEN 'as_of' ELSE 'latest' END AS header_match,
       h.start_lsn AS header_lsn, h.seq_val AS header_seq_val, h.operation AS header_operation,
       customer_id, employee_id, order_date, freight
FROM line_changes l LEFT JOIN header_changes h ON h.order_id = l.order_id AND h.operation <> 3
WHERE l.operation IN (2, 4)
QUALIFY row_number() OVER (PARTITION BY l.start_lsn, l.seq_val, l.operation
                           ORDER BY header_match = 'as_of' DESC, h.start_lsn DESC, h.seq_val DESC, h.operation DESC) = 1
