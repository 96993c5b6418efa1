-- Each financial sheet as clean labels and numbers.
SELECT * EXCLUDE (reading) FROM statement_readings WHERE reading = 'money'
