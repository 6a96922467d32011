WITH cleaned AS (
    SELECT *, trim(finish, {{white_space}}) AS bare,
        regexp_replace(regexp_replace(bare, ' ', 'T'), '\.[0-9]+', '', 'g') AS written,
        regexp_extract(written,
            '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})(?:T((?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)'
            || '(?:Z|([+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?)?)?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']) AS parts
    FROM {{status_reports}}
),
moments AS (
    SELECT *,
        try_strptime(
            replace(parts.day, '-', '') || rpad(replace(parts.clock, ':', ''), 6, '0'), '%Y%m%d%H%M%S')
        - to_hours((parts.sign || '0' || parts.hours)::INT)
        - to_minutes((parts.sign || '0' || parts.minutes)::INT) AS utc
    FROM cleaned
)
SELECT poll_id, site_id,
    lower(bare) NOT IN ('', 'null', 'none', 'undefined', '0', '00000000') AS finish_valid,
    CASE WHEN parts.day >= '0001' AND year(utc) BETWEEN 1 AND 9999
        THEN strftime(utc, '%Y-%m-%dT%H:%M:%S')
        ELSE rtrim(regexp_replace(written, '[+-][0-9]{2}:?[0-9]{2}$', ''), 'Z') END AS finish_utc,
    left(replace(trim(started, {{white_space}}), '-', ''), 8) AS delta_date
FROM moments
