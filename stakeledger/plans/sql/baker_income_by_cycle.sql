-- Per cycle and delegate: rewards, fees and deposits credited to the freezer balance.
SELECT c.cycle, u.delegate,
       CAST(SUM(CASE WHEN u.category = 'rewards' THEN u.change ELSE 0 END) AS BIGINT) AS rewards,
       CAST(SUM(CASE WHEN u.category = 'fees' THEN u.change ELSE 0 END) AS BIGINT) AS fees,
       CAST(SUM(CASE WHEN u.category = 'deposits' THEN u.change ELSE 0 END) AS BIGINT) AS deposits
FROM balance_updates u JOIN (SELECT DISTINCT level, cycle FROM blocks) c ON u.level = c.level
WHERE u.kind = 'freezer' AND (u.status IS NULL OR u.status = 'applied')
GROUP BY c.cycle, u.delegate
