-- Each snapshot's rows by state.
SELECT ts,
    count(*) FILTER (availability_state = 'available') AS available_rows,
    count(*) FILTER (availability_state = 'rented') AS rented_rows,
    count(*) FILTER (availability_state = 'unavailable') AS unavailable_rows,
    count(*) - available_rows - rented_rows - unavailable_rows AS other_rows,
    count(*) AS total_rows
FROM offers_raw
GROUP BY ts
