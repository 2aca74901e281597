SELECT campaign AS campaign_id, description AS campaign_type, start_day, end_day
FROM campaign_desc
WHERE line_no IN (SELECT min(line_no) FROM campaign_desc WHERE campaign IS NOT NULL GROUP BY campaign)
