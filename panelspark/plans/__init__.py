"""Jobs that build stage tables, the loan panel, descriptive tables and model estimates."""
