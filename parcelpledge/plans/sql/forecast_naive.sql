WITH frame AS $forecast_frame,
predictions AS (
    SELECT later.grain, later.service_tier, later.period, later.actual, earlier.actual AS prediction
    FROM frame AS later
    LEFT JOIN frame AS earlier
        ON earlier.split = 'train'
        AND earlier.service_tier = later.service_tier
        AND earlier.period = (later.period[1:4]::INT - 1) || later.period[5:]
    WHERE later.split = 'test'
)
SELECT * FROM $forecast_errors
