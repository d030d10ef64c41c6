-- The newest snapshot of each name on each platform.
FROM service_health QUALIFY row_number() OVER (PARTITION BY service_name, platform ORDER BY collected_at DESC) = 1
