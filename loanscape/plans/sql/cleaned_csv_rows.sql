-- Readable dates are respelled as the API writes them, so that one set of rules serves both.
WITH headers AS {{header_drift}},
numbered AS (SELECT file_id, record_no, row_number() OVER (ORDER BY file_id, record_no) AS row_id FROM csv_records),
named AS (
    SELECT row_id, clean_name, CASE
        WHEN field IN {{missing_words}} THEN NULL
        WHEN clean_name <> 'end_of_period' AND clean_name NOT LIKE '%date%' THEN field
        WHEN regexp_full_match(field, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} AM')
            THEN coalesce(strftime(try_strptime(field, '%m/%d/%Y %H:%M:%S AM'), '%Y-%m-%dT00:00:00.000'), 'unreadable')
        ELSE 'unreadable'
    END AS field
    FROM {{csv_fields}} JOIN headers USING (file_id, position) JOIN numbered USING (file_id, record_no)
    WHERE record_no <> 0
        AND file_id NOT IN (SELECT file_id FROM headers WHERE status IN ('missing', 'repeated'))
),
csv_text AS (
    PIVOT named ON clean_name IN (
        end_of_period, loan_number, region, country_code, country, borrower, guarantor_country_code,
        guarantor, loan_type, loan_status, interest_rate, currency_of_commitment, project_id,
        project_name, original_principal_amount, cancelled_amount, undisbursed_amount,
        disbursed_amount, repaid_to_bank, due_to_bank, exchange_adjustment, borrowers_obligation,
        sold_third_party, repaid_third_party, due_third_party, loans_held, first_repayment_date,
        last_repayment_date, agreement_signing_date, board_approval_date, effective_date_most_recent,
        closed_date_most_recent, last_disbursement_date
    ) USING max(field) GROUP BY row_id
)
SELECT file_id, typed.* EXCLUDE (row_id) FROM {{typed_rows csv_text}} typed JOIN numbered USING (row_id)
