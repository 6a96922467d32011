WITH last_runs AS (
    SELECT site_id, run_id FROM task_results
    WHERE job = 'import'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY started_at DESC, result_id DESC) = 1
),
restored AS (
    SELECT site_id FROM task_results JOIN last_runs USING (site_id, run_id)
    WHERE job = 'import' AND status IS DISTINCT FROM 'success'
    EXCEPT
    SELECT site_id FROM bseg b JOIN bseg g USING (site_id, bukrs, belnr, gjahr, buzei)
    WHERE b.slot = 'blue' AND b._source = 'core'
        AND g.slot = 'green' AND g._source IS DISTINCT FROM 'core'
    EXCEPT
    SELECT site_id FROM bkpf b JOIN bkpf g USING (site_id, bukrs, belnr, gjahr)
    WHERE b.slot = 'blue' AND b._source = 'core'
        AND g.slot = 'green' AND g._source IS DISTINCT FROM 'core'
)
SELECT * EXCLUDE (slot) FROM bseg
WHERE slot = CASE WHEN _source = 'core' AND site_id IN (FROM restored) THEN 'blue' ELSE 'green' END
