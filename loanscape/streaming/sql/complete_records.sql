SELECT end_of_period, loan_number, country_code, loan_status, disbursed_amount,
    repaid_to_bank + repaid_third_party AS total_repaid, due_to_bank + due_third_party AS total_due
FROM loans NATURAL JOIN loan_money NATURAL JOIN loan_thirdparty
