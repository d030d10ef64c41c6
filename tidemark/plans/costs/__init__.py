"""Jobs that collect and report cloud and vendor spend."""
