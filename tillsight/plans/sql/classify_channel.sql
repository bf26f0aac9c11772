SELECT the_transaction_id, rdt_idr_reallocated_digital_type,
    CASE WHEN rdt_idr_reallocated_digital_type IN (0, 2, 6, 7, 8, 9) THEN 'INSTORE'
         WHEN rdt_idr_reallocated_digital_type IN (1, 3, 4, 5, 10) THEN 'OUTSTORE' END AS type_canal
FROM delivery_detail
