WITH batch AS (SELECT * EXCLUDE (file_id) FROM {{cleaned_csv_rows}}),
accepted AS {{accepted_rows batch}},
all_loans AS {{history_after loans accepted}},
all_money AS {{history_after loan_money accepted}},
all_thirdparty AS {{history_after loan_thirdparty accepted}},
all_countries AS {{countries_after accepted}}
SELECT (SELECT max(end_of_period) FROM all_loans) AS latest_eop, *
FROM (
    WITH loans AS (SELECT end_of_period, loan_number, country_code FROM all_loans),
    loan_money AS (
        SELECT end_of_period, loan_number, disbursed_amount, repaid_to_bank, borrowers_obligation FROM all_money
    ),
    loan_thirdparty AS (SELECT end_of_period, loan_number, repaid_third_party FROM all_thirdparty),
    countries AS (FROM all_countries)
    FROM {{exposure_by_region}}
)
