-- Purchase events whose user has a live final profile.
WITH ev AS (SELECT * FROM events WHERE user_id IS NOT NULL),
ch AS (
    SELECT user_id, event_id, ts, event_type, CASE WHEN event_type = 'signup' THEN props END AS profile
    FROM ev WHERE event_type IN ('signup', 'error')
), live AS (
    SELECT user_id, profile, event_id FROM ch
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC, ts DESC NULLS LAST, event_type DESC) = 1
), buys AS (SELECT user_id, event_id, ts FROM ev WHERE event_type = 'purchase')
SELECT b.event_id, b.user_id, l.profile FROM buys b JOIN live l USING (user_id) WHERE l.profile IS NOT NULL
