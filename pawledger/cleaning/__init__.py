"""Transform raw, string-typed notices into the typed table used by the marts."""
