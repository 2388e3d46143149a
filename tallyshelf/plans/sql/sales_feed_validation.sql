WITH lines AS (
    SELECT
        *,
        if(ends_with(csv_line, chr(13)), csv_line[:-2], csv_line) AS line,
        rtrim(repeat('([^",]*|"(?:[^"]|"")*"),', 4), ',') AS pattern
    FROM (SELECT DISTINCT * FROM sales_feed)
),
judged AS (
    SELECT
        *,
        [regexp_extract(line, '^' || pattern || '$', 1), regexp_extract(line, '^' || pattern || '$', 2),
            regexp_extract(line, '^' || pattern || '$', 3), regexp_extract(line, '^' || pattern || '$', 4)] AS raw,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN raw] AS f,
        CASE
            WHEN regexp_full_match(line, pattern) IS NOT TRUE THEN 'malformed'
            WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d') OR f[1] < '0001' OR try_cast(f[1] AS DATE) IS NULL
                THEN 'bad_date'
            WHEN f[2] = '' THEN 'bad_family'
            WHEN NOT regexp_full_match(f[3], '-?\d{1,9}(\.\d{1,3})?') THEN 'bad_units'
            WHEN NOT regexp_full_match(f[4], '\d{1,9}') THEN 'bad_promotion'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', f, NULL) AS good
    FROM lines
)
SELECT
    feed_id, store_nbr, received_at, status,
    good[1]::DATE AS sale_date, good[2] AS family, good[3]::DOUBLE AS units, good[4]::INT AS onpromotion
FROM judged
