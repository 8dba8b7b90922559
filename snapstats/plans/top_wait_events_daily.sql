-- Top five active events per server and UTC day by sessions x interval seconds.
WITH g AS (
  SELECT server, CAST(time AS DATE) AS day, event, wait_class,
         sum(sessions * elapsed_s)::DECIMAL(38,2) AS db_seconds
  FROM {{system_events_corrected}} e WHERE status = 'Active' GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY server, day
                                  ORDER BY db_seconds DESC, event, wait_class) AS INTEGER) AS rank
FROM g QUALIFY rank <= 5
