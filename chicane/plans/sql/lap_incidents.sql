-- uses: spanned_laps, judged_records
WITH happenings AS (
    SELECT DISTINCT endpoint, session_key, driver_number, date, text['category'] AS category, text['flag'] AS flag,
           text['message'] AS message
    FROM judged_records WHERE endpoint = 'race_control'
    UNION ALL
    SELECT endpoint, session_key, driver_number, date, NULL, NULL, NULL
    FROM judged_records WHERE endpoint = 'team_radio' AND verdict = 'accepted'
)
SELECT l.session_key, l.driver_number, lap_number, count(*) FILTER (endpoint = 'race_control') AS messages,
       count(*) FILTER (flag = 'YELLOW') AS yellow_flags,
       count(*) FILTER (category = 'SafetyCar') AS safety_car_messages,
       count(*) FILTER (endpoint = 'team_radio') AS radio_clips
FROM spanned_laps l JOIN happenings h USING (session_key)
WHERE coalesce(h.driver_number, l.driver_number) = l.driver_number AND date >= date_start AND date < next_date_start
GROUP BY ALL
