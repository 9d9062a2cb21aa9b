SELECT
    field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS records,
    min(poll_ts) AS first_poll,
    max(poll_ts) AS last_poll
FROM page_records, LATERAL json_each(record) AS field
WHERE json_type(record) = 'OBJECT'
GROUP BY ALL
