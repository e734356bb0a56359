-- The UTC instant of each readable value in the enclosing query's time_texts(text).
WITH pieces AS (
    SELECT DISTINCT text, unnest(regexp_extract(
        trim(text, ' '),
        '^(\d{4})(?:-(\d\d)(?:-(\d\d)(?:T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d):(\d\d))?)?)?)?\z',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']))
    FROM time_texts
), numbers AS (
    SELECT text,
        try_cast(y || '-' || coalesce(nullif(mo, ''), '01') || '-' || coalesce(nullif(d, ''), '01') AS DATE) AS day,
        ('0' || h)::BIGINT AS hours, ('0' || mi)::BIGINT AS minutes, ('0' || s)::BIGINT AS seconds,
        rpad(fraction, 6, '0')::BIGINT AS micros,
        if(sign = '-', -1, 1) * (('0' || zone_h)::BIGINT * 60 + ('0' || zone_mi)::BIGINT) AS zone_minutes
    FROM pieces
    WHERE y > '0000' AND h < '24' AND mi < '60' AND s < '60' AND zone_mi < '60'
)
SELECT text,
    day::TIMESTAMP + to_microseconds(((hours * 60 + minutes - zone_minutes) * 60 + seconds) * 1000000 + micros) AS instant
FROM numbers
WHERE abs(zone_minutes) <= 18 * 60
