SELECT end_of_period, loan_number, original_principal_amount,
    cancelled_amount + undisbursed_amount + disbursed_amount AS accounted_for,
    original_principal_amount - accounted_for AS difference,
    if(difference IS NULL, 'incomplete', 'mismatch') AS problem
FROM loan_money
WHERE difference IS DISTINCT FROM 0
