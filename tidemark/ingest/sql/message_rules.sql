-- Common table expressions that apply the message rules to a relation named records.
envelope_fields AS (
    SELECT record_id, field.key AS name, field.value, field.type
    FROM (SELECT * FROM records WHERE json_valid(msg_value)) AS valid,
        json_each(TRY_CAST(msg_value AS JSON)) AS field
    WHERE regexp_matches(msg_value, '^\s*\{')
    QUALIFY row_number() OVER (PARTITION BY record_id, field.key ORDER BY field.id DESC) = 1
),
envelopes AS (
    SELECT
        record_id,
        bool_or(name = 'source') AS has_source,
        bool_or(name = 'timestamp') AS has_timestamp,
        bool_or(name = 'data') AS has_data,
        max(value ->> '$') FILTER (name = 'source' AND type = 'VARCHAR') AS tag,
        max(value ->> '$') FILTER (name = 'data' AND type = 'VARCHAR') AS data
    FROM envelope_fields
    GROUP BY record_id
),
outer_fields AS (
    SELECT record_id, field.key AS name, field.value, field.type
    FROM envelopes, json_each(TRY_CAST(data AS JSON)) AS field
    WHERE regexp_matches(data, '^\s*\{')
    QUALIFY row_number() OVER (PARTITION BY record_id, field.key ORDER BY field.id DESC) = 1
),
payload_fields AS (
    SELECT * FROM outer_fields
    UNION ALL
    SELECT record_id, parent.name || '.' || field.key, field.value, field.type
    FROM outer_fields AS parent, json_each(parent.value) AS field
    WHERE parent.type = 'OBJECT'
    QUALIFY row_number() OVER (
        PARTITION BY record_id, parent.name, field.key ORDER BY field.id DESC
    ) = 1
),
readings AS (
    SELECT
        *,
        value ->> '$' AS text,
        nullif(
            regexp_extract(text, '^\s*(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?)\s*$', 1), ''
        ) AS digits,
        CASE
            WHEN type = 'BOOLEAN' THEN (text = 'true')::HUGEINT
            WHEN regexp_matches(digits, '[eE]') THEN TRY_CAST(trunc(digits::DOUBLE) AS HUGEINT)
            ELSE TRY_CAST(split_part(digits, '.', 1) AS HUGEINT)
        END AS whole
    FROM (
        SELECT * FROM payload_fields
        UNION ALL
        SELECT * REPLACE ('/timestamp' AS name) FROM envelope_fields WHERE name = 'timestamp'
    )
),
contents AS (
    SELECT
        record_id,
        TRY_CAST(max(whole) FILTER (name = '/timestamp') AS BIGINT) AS millis,
        TRY_CAST(max(whole) FILTER (name = 'bitcoin.usd') AS INT) AS usd,
        TRY_CAST(max(digits) FILTER (name = 'bitcoin.usd') AS DOUBLE) AS exact_usd,
        TRY_CAST(max(whole) FILTER (name = 'bitcoin.eur') AS INT) AS eur,
        TRY_CAST(max(whole) FILTER (name = 'height') AS BIGINT) AS height,
        max(text) FILTER (name = 'hash' AND type = 'VARCHAR') AS hash_string,
        max(coalesce(text, 'null'))
            FILTER (name = 'hash' AND type NOT IN ('OBJECT', 'ARRAY')) AS hash_text,
        TRY_CAST(max(whole) FILTER (name = 'fastestFee') AS INT) AS fastest,
        TRY_CAST(max(whole) FILTER (name = 'halfHourFee') AS INT) AS half_hour,
        TRY_CAST(max(whole) FILTER (name = 'hourFee') AS INT) AS full_hour,
        TRY_CAST(max(whole) FILTER (name = 'economyFee') AS INT) AS economy,
        TRY_CAST(max(whole) FILTER (name = 'minimumFee') AS INT) AS minimum,
        TRY_CAST(max(whole) FILTER (name = 'count') AS INT) AS transactions,
        TRY_CAST(max(whole) FILTER (name = 'vsize') AS BIGINT) AS vsize
    FROM readings
    GROUP BY record_id
),
messages AS (
    SELECT
        *,
        CASE
            WHEN NOT has_timestamp THEN 'missing_timestamp'
            WHEN NOT has_data THEN 'missing_data'
            WHEN regexp_matches(data, '\S') AND NOT json_valid(data) THEN 'malformed_payload'
            WHEN millis < epoch_ms(TIMESTAMP '0001-01-01')
                OR millis >= epoch_ms(TIMESTAMP '2148-01-01') THEN 'time_out_of_range'
        END AS flaw,
        CASE
            WHEN NOT coalesce(json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{'), false)
                THEN 'malformed_message'
            WHEN NOT coalesce(has_source, false) THEN 'missing_source'
            WHEN tag IN ('price', 'blocktip', 'fees') THEN flaw
        END AS reason,
        CASE
            WHEN reason IS NOT NULL THEN 'bad'
            WHEN tag IN ('price', 'blocktip', 'fees') THEN 'routed'
            ELSE 'unrouted'
        END AS verdict,
        CASE WHEN flaw IS NULL THEN make_timestamp(coalesce(millis, 0) * 1000) END AS event_time,
        strftime(event_time, '%Y%m%d%H')::INT AS event_hour
    FROM records
    LEFT JOIN envelopes USING (record_id)
    LEFT JOIN contents USING (record_id)
),
routed AS (
    SELECT
        *,
        tag AS source,
        CASE tag WHEN 'price' THEN coalesce(usd, 0) END AS usd_price,
        CASE tag WHEN 'blocktip' THEN coalesce(height, 0) END AS block_height,
        CASE tag WHEN 'blocktip' THEN coalesce(hash_text, '') END AS block_hash,
        CASE tag WHEN 'fees' THEN coalesce(fastest, 0) END AS fastest_fee,
        CASE tag WHEN 'fees' THEN coalesce(half_hour, 0) END AS half_hour_fee,
        CASE tag WHEN 'fees' THEN coalesce(full_hour, 0) END AS hour_fee,
        CASE tag WHEN 'fees' THEN coalesce(economy, 0) END AS economy_fee,
        CASE tag WHEN 'fees' THEN coalesce(minimum, 0) END AS minimum_fee
    FROM messages
    WHERE verdict = 'routed'
)
