WITH events AS (
    SELECT DISTINCT tdt_serial_number_rfid, the_transaction_id, tdt_num_line, the_date_transaction, tdt_type_detail
    FROM transaction_detail
    WHERE the_transaction_status <> 'canceled'
      AND tdt_type_detail IN ('sale', 'return')
      AND regexp_matches(tdt_serial_number_rfid, '\S')
), paired AS (
    SELECT *,
           lag(tdt_type_detail) OVER serial AS previous_type,
           lag(the_transaction_id) OVER serial AS previous_transaction_id,
           lag(tdt_num_line) OVER serial AS previous_num_line,
           lag(the_date_transaction) OVER serial AS previous_date_transaction
    FROM events
    WINDOW serial AS (
        PARTITION BY tdt_serial_number_rfid
        ORDER BY the_date_transaction, the_transaction_id, tdt_num_line, tdt_type_detail
    )
)
SELECT tdt_serial_number_rfid, the_transaction_id, tdt_num_line, the_date_transaction,
       previous_transaction_id, previous_num_line, previous_date_transaction
FROM paired
WHERE tdt_type_detail = 'sale' AND previous_type = 'sale'
