-- Cleaned suppliers: rows with an id, missing-email flag, newest load time.
SELECT supplier_id, supplier_name, contact_email, country,
       contact_email IS NULL AS is_email_missing,
       (SELECT max(load_ts) FROM suppliers_raw) AS updated_at
FROM suppliers_raw
WHERE supplier_id IS NOT NULL
