SELECT file_name, flagged, dropped,
       count(*) FILTER (flagged = erroneous AND dropped != valid) AS row_count,
       sum(if(flagged = erroneous AND dropped != valid, total_amount, 0))::DECIMAL(30, 2) AS total_amount
FROM (SELECT *, unnest([false, false, true, true]) AS flagged, unnest([false, true, false, true]) AS dropped
    FROM records)
GROUP BY file_name, flagged, dropped
