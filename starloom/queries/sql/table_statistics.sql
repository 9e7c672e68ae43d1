WITH measured AS (
    SELECT count(*) AS row_count, {
        'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
        'bounds': [min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR]
    }
    FROM till_sales
),
described AS (
    SELECT *,
        CASE WHEN column_name = 'transaction_time'
            THEN [strftime(bound::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f') FOR bound IN m.bounds]
            ELSE m.bounds
        END AS shown
    FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE m)
)
SELECT column_name, row_count, row_count - m.filled AS null_count, m.different AS distinct_count,
    shown[1] AS min_value, shown[2] AS max_value
FROM described
