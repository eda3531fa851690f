-- The rows of the batch $1 that a load accepts.
SELECT * FROM (
    SELECT * FROM (SELECT DISTINCT * FROM {{complete_rows $1}})
    QUALIFY count(*) OVER (PARTITION BY end_of_period, loan_number) = 1
) ANTI JOIN loans USING (end_of_period, loan_number)
