-- The rows of predictions with their absolute percentage error.
SELECT *, abs(actual - prediction) / nullif(abs(actual), 0) AS absolute_percentage_error
FROM predictions
