"""Jobs that discover, classify and curate the table catalog."""
