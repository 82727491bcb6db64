SELECT * FROM credit_grants WHERE auth_at::DATE BETWEEN DATE '2018-07-25' AND DATE '2018-07-31'
