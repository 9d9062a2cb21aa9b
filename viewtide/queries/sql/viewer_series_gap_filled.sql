WITH
polled AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot,
        count(*) AS polls,
        avg(audience) AS mean
    FROM (SELECT timestamp, sum(coalesce(viewer_count, 0)) AS audience FROM clean GROUP BY ALL)
    GROUP BY ALL
),
slots AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM polled
),
filled AS (
    SELECT
        slots.slot,
        if(earlier.slot = later.slot, earlier.polls, 0) AS polls,
        if(
            earlier.slot = later.slot,
            earlier.mean,
            earlier.mean + (later.mean - earlier.mean)
                * epoch(slots.slot - earlier.slot) / epoch(later.slot - earlier.slot)
        ) AS viewers
    FROM slots
    ASOF JOIN polled AS earlier ON slots.slot >= earlier.slot
    ASOF JOIN polled AS later ON slots.slot <= later.slot
)
SELECT *, avg(viewers) OVER (ORDER BY slot ROWS 95 PRECEDING) AS daily_average
FROM filled
