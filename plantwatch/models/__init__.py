"""Models trained on the poll history. Spark scans the data; each model holds a few parameters."""
