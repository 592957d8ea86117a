"""Readers: raw extracts bound by header name to a text schema (with the
remote-or-fallback rule) and stage tables read with a declared schema."""
