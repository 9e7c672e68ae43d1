-- The second run skips every order that the first one loaded a line of.
SELECT *, CASE WHEN early THEN 1 ELSE 2 END AS load_run
FROM order_facts
QUALIFY early OR NOT bool_or(early) OVER (PARTITION BY order_id)
