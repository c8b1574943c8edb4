WITH p AS (
    SELECT batch_id, seq, shipment_last_modified_datetime AS version_text,
           CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS v1,
           CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(substr(shipment_last_modified_datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS v2,
           CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)') THEN timezone('UTC', try_strptime(substr(shipment_last_modified_datetime, 1, 22) || substr(shipment_last_modified_datetime, 24, 2), '%Y-%m-%dT%H:%M:%S%z')) END AS v3,
           CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S.%g%z')) END AS v4
    FROM shipment_records
)
SELECT batch_id, seq, version_text,
       CAST(CASE WHEN v1 IS NOT NULL THEN 1 WHEN v2 IS NOT NULL THEN 2 WHEN v3 IS NOT NULL THEN 3
                 WHEN v4 IS NOT NULL THEN 4 END AS INTEGER) AS matched,
       coalesce(v1, v2, v3, v4) AS version
FROM p
