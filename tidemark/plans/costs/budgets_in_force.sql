FROM (SELECT service_name AS cost_source, unnest(budgets, recursive := true) FROM service_registry) WHERE active
