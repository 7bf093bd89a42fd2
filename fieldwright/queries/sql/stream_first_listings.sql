SELECT guid, seq, polled_at, consecutive, created_on FROM first_listings
