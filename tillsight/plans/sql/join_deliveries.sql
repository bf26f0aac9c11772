SELECT t.the_transaction_id, t.tdt_num_line, d.rdt_idr_reallocated_digital_type
FROM transaction_detail t JOIN delivery_detail d ON d.the_transaction_id = t.the_transaction_id
