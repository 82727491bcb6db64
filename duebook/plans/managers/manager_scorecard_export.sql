SELECT '' AS row_index, TIMESTAMP '2018-08-01 10:00:00' AS modified_at, 1 AS version,
       business, district, center, parent_company, company, area, manager_id, manager_name, employed,
       used_credit, credit_limit, active_users, dpd1_users, dpd7_users, dpd30_users, max_dpd,
       principal, outstanding, dpd1_amount, dpd7_amount, dpd30_amount, cohort_date,
       manager_department, manager_district, manager_center, segment AS user_segment,
       approved_users, dpd180_users, dpd180_amount
FROM (${manager_scorecard})
