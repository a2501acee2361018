SELECT user_id, window_start, window_end, accuracy, focus_score, low_streak
FROM {{low_streaks}}
WHERE low_streak >= 2
