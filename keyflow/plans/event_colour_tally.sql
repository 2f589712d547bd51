-- Tally over events: click red, view green, purchase blue; latest by (event_id, ts, event_type).
WITH ch AS (
    SELECT user_id, event_id, ts, event_type,
           CASE event_type WHEN 'click' THEN 'red' WHEN 'view' THEN 'green' WHEN 'purchase' THEN 'blue' END AS colour
    FROM events
    WHERE user_id IS NOT NULL AND event_type IN ('click', 'view', 'purchase')
), cur AS (
    SELECT user_id, colour FROM ch
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC, ts DESC NULLS LAST, event_type DESC) = 1
)
SELECT e.colour, coalesce(n, 0)::BIGINT AS count
FROM (SELECT DISTINCT colour FROM ch) e
LEFT JOIN (SELECT colour, count(*) AS n FROM cur GROUP BY colour) c USING (colour)
