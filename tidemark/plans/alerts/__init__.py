"""The anomaly detector, the alerter and the alert queue."""
