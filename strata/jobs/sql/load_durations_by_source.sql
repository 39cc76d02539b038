-- From first task start to the end of the last task, per load, and the task with the most time.
WITH t AS (SELECT DISTINCT * FROM task_runs),
loads AS (
    SELECT source_table, load_id, min(started_at) AS a,
           min(ended_at) FILTER (WHERE task_key = 'agg' AND upper(trim(status)) = 'SUCCESS') AS b
    FROM t GROUP BY ALL
), spent AS (
    SELECT source_table, task_key, sum(epoch_us(ended_at) - epoch_us(started_at)) AS us FROM t WHERE ended_at IS NOT NULL GROUP BY ALL
), slow AS (
    SELECT source_table, task_key FROM spent QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY us DESC, task_key) = 1
)
SELECT l.source_table, count(*) AS loads, count(b) AS finished_loads,
       median((epoch_us(b) - epoch_us(a)) / 1e6) AS median_seconds, max((epoch_us(b) - epoch_us(a)) / 1e6) AS max_seconds,
       any_value(s.task_key) AS slowest_task
FROM loads l LEFT JOIN slow s USING (source_table) GROUP BY l.source_table
