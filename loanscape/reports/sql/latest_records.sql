-- The loans of the latest period that have all three satellite rows.
SELECT * FROM {{latest loans}} NATURAL JOIN loan_money NATURAL JOIN loan_dates NATURAL JOIN loan_thirdparty
