-- Per month of creation: approvals, mean and max hours from creation to approval.
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS approved,
       avg(epoch_us(approved_at) - epoch_us(created_at)) / 3.6e9 AS mean_hours,
       max(epoch_us(approved_at) - epoch_us(created_at)) / 3.6e9 AS max_hours
FROM user_requests WHERE approved_at IS NOT NULL GROUP BY 1
