SELECT end_of_period, loan_number, borrowers_obligation,
    due_to_bank + due_third_party + exchange_adjustment AS expected,
    borrowers_obligation - expected AS difference,
    if(difference IS NULL, 'incomplete', 'mismatch') AS problem
FROM loan_money NATURAL JOIN loan_thirdparty
WHERE difference IS DISTINCT FROM 0
