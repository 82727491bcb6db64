SELECT * FROM decision_log WHERE log_date BETWEEN DATE '2018-04-01' AND DATE '2018-08-01'
