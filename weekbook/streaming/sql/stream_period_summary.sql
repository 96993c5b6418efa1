-- Once everything has arrived, the live summary is the period summary.
SELECT * FROM period_summary
