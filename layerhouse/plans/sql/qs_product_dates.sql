-- Derived end date before the start date.
SELECT prd_id, prd_nm, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt
