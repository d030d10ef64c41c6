"""Jobs that process recorded provider API responses and cloud resource listings."""
