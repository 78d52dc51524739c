SELECT coalesce(race, 'Unknown') AS patient_race, count(*) AS encounters,
    avg(mean_stay)::DOUBLE AS avg_patient_length_of_stay, avg(length_of_stay) AS avg_own_stay
FROM gold
GROUP BY ALL
