"""Jobs that profile columns and choose the segments to track."""
