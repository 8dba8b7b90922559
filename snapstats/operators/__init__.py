"""DataFrame operators over the raw exports; each returns a lazy DataFrame."""
