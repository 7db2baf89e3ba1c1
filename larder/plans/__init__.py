"""Load plans (database and feed paths) and the reports over the warehouse."""
