"""Jobs that propose, run and report reconciliation rules."""
