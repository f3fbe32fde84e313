"""Models fitted to the data: tariffs, durations, payment types, demand and anomalies."""
