"""Key validation for the lake's tables and audits of the data cleaning steps."""
