-- The tables $1 to $6 (loans, money, dates, third party, projects, countries) joined together.
SELECT
    end_of_period, loan_number, c.region, l.country_code, c.country, l.borrower,
    l.guarantor_country_code, g.country AS guarantor, l.loan_type, l.loan_status, m.interest_rate,
    m.currency_of_commitment, l.project_id, p.project_name, m.original_principal_amount,
    m.cancelled_amount, m.undisbursed_amount, m.disbursed_amount, m.repaid_to_bank, m.due_to_bank,
    m.exchange_adjustment, m.borrowers_obligation, t.sold_third_party, t.repaid_third_party,
    t.due_third_party, m.loans_held, d.first_repayment_date, d.last_repayment_date,
    d.agreement_signing_date, d.board_approval_date, d.effective_date_most_recent,
    d.closed_date_most_recent, d.last_disbursement_date, c.is_guarantor
FROM $1 l
JOIN $2 m USING (end_of_period, loan_number)
JOIN $3 d USING (end_of_period, loan_number)
JOIN $4 t USING (end_of_period, loan_number)
JOIN $5 p ON p.project_id = l.project_id
JOIN $6 c ON c.country_code = l.country_code
LEFT JOIN $6 g ON g.country_code = l.guarantor_country_code
