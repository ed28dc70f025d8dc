"""Play-to-catalog matching: coverage metrics, mismatch diagnostics, fuzzy matching and artist entity resolution."""
