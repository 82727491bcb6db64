SELECT * FROM credit_applications WHERE product_code IN (4040, 4041, 4043, 4046, 4047)
