-- Roles under the application scheme.
SELECT id, role AS old_role,
       CASE WHEN role IS NULL OR role = '' THEN 'user' WHEN role = 'manager' THEN 'executive'
            WHEN role = 'technician' THEN 'dept_head' WHEN role = 'employee' THEN 'user' ELSE role END AS role
FROM users
