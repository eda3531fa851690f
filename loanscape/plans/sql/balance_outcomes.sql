WITH offered AS (
    SELECT DISTINCT
        end_of_period, loan_number, currency_of_commitment, interest_rate, original_principal_amount,
        cancelled_amount, undisbursed_amount, disbursed_amount, repaid_to_bank, due_to_bank,
        exchange_adjustment, borrowers_obligation, loans_held
    FROM import_data
    WHERE end_of_period IS NOT NULL AND loan_number IS NOT NULL AND disbursed_amount IS NOT NULL
),
same AS (SELECT end_of_period, loan_number, true AS is_same FROM (FROM offered INTERSECT FROM loan_money)),
keyed AS (
    SELECT end_of_period, loan_number, count(*) AS n_versions,
        min(borrowers_obligation) AS obligation, min(disbursed_amount) AS disbursed
    FROM offered GROUP BY ALL
)
SELECT end_of_period, loan_number,
    CASE
        WHEN n_versions > 1 THEN 'conflict'
        WHEN stored.loan_number IS NULL THEN 'inserted'
        WHEN is_same THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    borrowers_obligation AS old_obligation,
    if(n_versions > 1, borrowers_obligation, obligation) AS new_obligation,
    if(n_versions > 1, disbursed_amount, disbursed) AS new_disbursed
FROM keyed
LEFT JOIN loan_money stored USING (end_of_period, loan_number)
LEFT JOIN same USING (end_of_period, loan_number)
