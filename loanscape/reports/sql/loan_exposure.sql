-- What each loan of the latest period adds to the exposure reports.
SELECT country_code, country, region, disbursed_amount AS total_disbursed,
    repaid_to_bank + repaid_third_party AS total_repaid, borrowers_obligation AS total_due
FROM {{latest loans}} NATURAL JOIN loan_money NATURAL JOIN loan_thirdparty NATURAL JOIN countries
