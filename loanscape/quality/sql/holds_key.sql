-- Whether table $1 holds the loan key of the row "staged".
EXISTS (FROM $1 t WHERE t.end_of_period = staged.end_of_period AND t.loan_number = staged.loan_number)
