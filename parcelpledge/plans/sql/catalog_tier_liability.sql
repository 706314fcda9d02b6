SELECT service_tier, sum(credit)::DOUBLE AS total_credit_liability
FROM $dated_final
GROUP BY service_tier
