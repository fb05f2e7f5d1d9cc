-- Every record of the case topic.
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType
FROM case_messages
WHERE topic = 'casos-nuevos'
