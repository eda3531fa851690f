-- Whether nothing more happens to a loan.
coalesce(
    lower(loan_status) IN ('fully repaid', 'fully cancelled', 'fully transferred', 'terminated'),
    false
)
