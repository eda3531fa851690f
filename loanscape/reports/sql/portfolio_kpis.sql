WITH sums AS (
    SELECT sum(original_principal_amount) AS total_commitment, sum(cancelled_amount) AS total_cancelled,
        sum(disbursed_amount) AS total_disbursed, sum(undisbursed_amount) AS total_undisbursed,
        sum(repaid_to_bank + repaid_third_party) AS total_repaid, sum(borrowers_obligation) AS total_due,
        100 * count(original_principal_amount) AS hundredfold_count,
        sum(interest_rate) AS rate_sum, count(nullif(interest_rate, 0)) AS n_rates
    FROM {{latest loan_money}} LEFT JOIN loan_thirdparty USING (end_of_period, loan_number)
)
SELECT CAST(COLUMNS('^total_') AS DECIMAL(22, 2)),
    (SELECT count(DISTINCT project_id) FROM {{latest loans}}) AS count_projects,
    {{fraction total_due total_disbursed}} AS pct_due,
    CAST(100 * {{fraction total_commitment hundredfold_count}} AS DECIMAL(12, 2)) AS avg_orig_p_amount,
    {{fraction rate_sum n_rates}} AS avg_int_rate
FROM sums
