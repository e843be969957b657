"""DataFrame operators: joins with size checks, peer scores, masters, identity resolution,
feature tables, lookups, cleaning and keyed upserts."""
