WITH
taken AS (
    SELECT
        run_no,
        timestamp,
        timestamp::DATE >= run_at::DATE - 7 AS in_bronze,
        in_bronze AND started IS NOT NULL AS in_silver
    FROM (
        SELECT *, (SELECT min(run_no) FROM good_runs WHERE run_at >= landed_at) AS run_no
        FROM landed
    )
    JOIN good_runs USING (run_no)
),
first_fed AS (SELECT timestamp, min(run_no) AS first_run FROM taken WHERE in_silver GROUP BY ALL)
SELECT
    run_id,
    run_at,
    count(taken.run_no) AS new_rows,
    count(*) FILTER (in_bronze) AS bronze_rows,
    count(*) FILTER (in_silver) AS silver_rows,
    count(DISTINCT timestamp) FILTER (in_silver AND first_run < run_no) AS revised_polls,
    sum(silver_rows) OVER (ORDER BY run_at, run_id)::BIGINT AS silver_total
FROM good_runs
LEFT JOIN taken USING (run_no)
LEFT JOIN first_fed USING (timestamp)
GROUP BY run_id, run_at
