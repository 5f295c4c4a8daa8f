"""Jobs: each reads the raw tables under a root folder and runs one query or stage."""
