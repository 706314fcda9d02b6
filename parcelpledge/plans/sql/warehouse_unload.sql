WITH spelled AS (
    SELECT * REPLACE (
        strftime(booking_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS booking_timestamp,
        left(is_guaranteed::VARCHAR, 1) AS is_guaranteed
    )
    FROM $warehouse_sync
)
SELECT nullif(COLUMNS('(.*)')::VARCHAR, '') AS "\1" FROM spelled
