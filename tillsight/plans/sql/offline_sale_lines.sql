SELECT t.* FROM transaction_detail t
JOIN business_unit b ON b.but_idr_business_unit = t.but_idr_business_unit
WHERE b.but_num_typ_but = 7 AND t.tdt_date_to_ordered IS NOT NULL
  AND t.tdt_type_detail IN ('sale', 'return') AND t.the_to_type = 'offline'
