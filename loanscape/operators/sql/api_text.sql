-- The raw API fields under their staging names.
SELECT * EXCLUDE (fetch_id, fetched_at, page_no) RENAME (
    borrower_s_obligation AS borrowers_obligation,
    sold_3rd_party AS sold_third_party,
    repaid_3rd_party AS repaid_third_party,
    due_3rd_party AS due_third_party,
    effective_date_most_recent_ AS effective_date_most_recent,
    closed_date_most_recent_ AS closed_date_most_recent
)
FROM api_rows
