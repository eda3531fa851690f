-- History table $1 once it has gained the keys it lacks from the accepted rows $2.
SELECT * FROM $1
UNION ALL BY NAME
SELECT * FROM $2 ANTI JOIN $1 USING (end_of_period, loan_number)
