-- Purchase events whose user had a live profile at that event.
WITH ev AS (SELECT * FROM events WHERE user_id IS NOT NULL),
ch AS (
    SELECT user_id, event_id, ts, event_type, CASE WHEN event_type = 'signup' THEN props END AS profile
    FROM ev WHERE event_type IN ('signup', 'error')
), live AS (
    SELECT user_id, profile, event_id FROM ch
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC, ts DESC NULLS LAST, event_type DESC) = 1
), buys AS (SELECT user_id, event_id, ts FROM ev WHERE event_type = 'purchase')
SELECT * FROM (SELECT b.event_id, b.user_id, (SELECT c.profile FROM ch c WHERE c.user_id = b.user_id AND c.event_id <= b.event_id ORDER BY c.event_id DESC, c.ts DESC NULLS LAST, c.event_type DESC LIMIT 1) AS profile FROM buys b) WHERE profile IS NOT NULL
