-- Requests each user may see: all for privileged roles, else their own.
SELECT u.id AS viewer_id, u.role,
       CASE WHEN u.role IN ('admin', 'executive', 'dept_head') THEN (SELECT count(*) FROM user_requests)
            ELSE (SELECT count(*) FROM user_requests r WHERE r.user_id = u.id) END AS visible_requests
FROM users u
