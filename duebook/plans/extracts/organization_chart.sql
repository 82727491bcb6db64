SELECT DISTINCT business, district, center, parent_company, company, area FROM users
