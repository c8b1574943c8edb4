SELECT user_id, ts, event_id, event_type, value, props FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC, event_id DESC NULLS LAST, event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST
) = 1
