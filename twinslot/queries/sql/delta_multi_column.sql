SELECT * EXCLUDE (_source, _imported_at),
    CASE WHEN cpudt >= '20260217' AND aedat >= '20260217' THEN 'both'
        WHEN cpudt >= '20260217' THEN 'entered' ELSE 'changed' END AS reason
FROM {{blue_headers}}
WHERE cpudt >= '20260217' OR aedat >= '20260217'
