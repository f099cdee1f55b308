"""Jobs that maintain, validate, export and analyze the monthly panel built from parsed report loads."""
