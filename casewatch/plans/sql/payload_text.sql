-- Message payloads as text.
SELECT try(decode(value)) AS value FROM case_messages
