-- Login emails resolved exactly to the smallest matching user id.
SELECT a.email, (SELECT min(u.id) FROM users u WHERE u.email = a.email) AS user_id,
       (SELECT min(u.id) FROM users u WHERE u.email = a.email) IS NOT NULL AS matched,
       count(*) AS attempts
FROM access_log a WHERE a.kind = 'login' AND a.email IS NOT NULL GROUP BY a.email
