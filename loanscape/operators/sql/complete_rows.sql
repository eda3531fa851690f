-- The staging rows of $1 that have all six required values.
SELECT * FROM $1
WHERE end_of_period IS NOT NULL AND loan_number IS NOT NULL AND country_code IS NOT NULL
    AND project_id IS NOT NULL AND disbursed_amount IS NOT NULL AND board_approval_date IS NOT NULL
