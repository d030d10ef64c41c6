"""Jobs that clean and deduplicate change data capture (CDC) tables."""
