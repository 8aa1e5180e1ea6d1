"""Writers of the published salary-per-hour table: overwrite, append, update and upsert."""
