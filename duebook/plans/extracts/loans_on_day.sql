SELECT * FROM loan_snapshots WHERE snapshot_date = DATE '2018-08-01'
