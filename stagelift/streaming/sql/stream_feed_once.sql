-- Each message once.
SELECT DISTINCT ON (message_id) * FROM lead_feed
