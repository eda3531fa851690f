-- The rows of table $1 at the latest period.
SELECT * FROM $1 SEMI JOIN (SELECT max(end_of_period) AS end_of_period FROM loans) USING (end_of_period)
