WITH inserted AS {{inserted_api_rows}}
SELECT end_of_period, count(*) AS n_loans, count(l.row_id) AS n_added,
    sum(m.disbursed_amount) AS total_disbursed, sum(m.borrowers_obligation) AS total_due
FROM {{history_after loans inserted}} l
LEFT JOIN {{history_after loan_money inserted}} m USING (end_of_period, loan_number)
GROUP BY end_of_period
