-- Users without credentials, legacy roles mapped to current ones.
SELECT id, email, name,
       CASE role WHEN 'manager' THEN 'executive' WHEN 'technician' THEN 'dept_head'
                 WHEN 'employee' THEN 'user' WHEN '' THEN 'user' ELSE role END AS role,
       department, is_active, created_at
FROM users
