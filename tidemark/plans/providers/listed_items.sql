-- uses: listing_pages
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS position FROM listing_pages
