-- uses: decoded_events
SELECT message_id, topic, verdict, * EXCLUDE (message_id, topic, verdict, received_at) FROM decoded_events
