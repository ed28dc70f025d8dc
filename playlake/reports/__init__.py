"""Reports built on the star schema.

Inputs use the fact table's column names, so most reports run on either the stored `songplays` table
or plays derived from the log. Reports that order plays within a session also need the raw play key.
"""
