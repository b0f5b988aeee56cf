-- Frame texts delivered more than once.
SELECT value, count(*)::BIGINT AS deliveries, min(frame_no) AS first_frame_no, max(frame_no) AS last_frame_no
FROM feed_frames GROUP BY value HAVING count(*) > 1
