-- The rows of the original bills.
SELECT * EXCLUDE (revision) FROM typed_bills WHERE revision IS NULL
