WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
),
pending AS (
    SELECT DISTINCT batch_id FROM landing_files
    WHERE batch_id NOT IN (SELECT batch_id FROM processed_batches WHERE status = 'SUCCESS')
),
snap AS (
    SELECT shipment_id, timezone('UTC', shipment_last_modified_datetime) AS cur FROM shipment_snapshot
),
per_folder AS (
    SELECT * FROM valid WHERE batch_id IN (SELECT batch_id FROM pending)
    QUALIFY row_number() OVER (PARTITION BY shipment_id, batch_id ORDER BY version DESC, seq DESC) = 1
),
ordered AS (
    SELECT f.shipment_id, f.batch_id, f.version, s.cur, s.shipment_id IS NOT NULL AS present,
           max(f.version) OVER (PARTITION BY f.shipment_id ORDER BY f.batch_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
           row_number() OVER (PARTITION BY f.shipment_id ORDER BY f.batch_id) AS rn
    FROM per_folder f LEFT JOIN snap s USING (shipment_id)
),
ops AS (
    SELECT batch_id,
           CASE WHEN NOT present AND rn = 1 THEN 'INSERT'
                WHEN version > CASE WHEN cur IS NULL THEN prior WHEN prior IS NULL THEN cur
                                    ELSE greatest(cur, prior) END THEN 'UPDATE'
                ELSE 'SKIP' END AS op
    FROM ordered
),
runs AS (
    SELECT batch_id,
           (SELECT coalesce(max(run_id), 0) FROM processed_batches) + row_number() OVER (ORDER BY batch_id) AS run_id
    FROM pending
)
SELECT r.run_id::BIGINT AS run_id,
       'SUCCESS' AS status,
       1::BIGINT AS folders,
       (SELECT count(*) FROM checked c WHERE c.batch_id = r.batch_id
          AND (c.shipment_id IS NULL OR c.version IS NULL))::BIGINT AS quarantined_rows,
       (SELECT count(*) FROM ops o WHERE o.batch_id = r.batch_id AND o.op = 'INSERT')::BIGINT AS records_added,
       (SELECT count(*) FROM ops o WHERE o.batch_id = r.batch_id AND o.op = 'UPDATE')::BIGINT AS records_updated,
       CASE WHEN r.run_id = (SELECT max(run_id) FROM runs)
             AND (SELECT count(*) FROM ops WHERE op <> 'SKIP') > 0 THEN r.run_id END::BIGINT AS snapshot_version,
       (SELECT timezone('UTC', max(modified_at)) FROM landing_files) AS run_time
FROM runs r
