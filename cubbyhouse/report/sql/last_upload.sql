SELECT last_run AS lastRun
FROM load_tasks
WHERE name = 'ЭДС_load_declarations'
