WITH fields AS (
    SELECT
        regexp_replace(line_text, '[\r\n]', '', 'g') AS line,
        [nullif(nullif(field, ''), '\N') FOR field IN string_split(line, ',')] AS parts
    FROM delimited_lines
)
SELECT
    CASE WHEN regexp_full_match(parts[1], '[+-]?\d+') THEN TRY_CAST(parts[1] AS INT) END AS id,
    parts[2] AS name,
    CASE
        WHEN regexp_full_match(parts[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(parts[3]) AS DOUBLE)
    END AS price
FROM fields
WHERE regexp_matches(line, '\S')
