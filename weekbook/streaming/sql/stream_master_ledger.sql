-- Once everything has arrived, the live ledger is the master ledger.
SELECT * FROM master_ledger
