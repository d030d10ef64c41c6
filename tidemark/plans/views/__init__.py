"""Jobs that parse the SQL definitions of warehouse views."""
