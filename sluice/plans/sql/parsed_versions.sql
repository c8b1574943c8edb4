SELECT batch_id, seq, shipment_last_modified_datetime AS version_text,
       CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
FROM shipment_records
