SELECT * FROM {{dates_reversed board_approval_date agreement_signing_date}}
UNION ALL SELECT * FROM {{dates_reversed agreement_signing_date effective_date_most_recent}}
UNION ALL SELECT * FROM {{dates_reversed effective_date_most_recent last_disbursement_date}}
UNION ALL SELECT * FROM {{dates_reversed first_repayment_date last_repayment_date}}
UNION ALL SELECT * FROM {{dates_reversed board_approval_date end_of_period}}
UNION ALL SELECT * FROM {{dates_reversed last_disbursement_date end_of_period}}
