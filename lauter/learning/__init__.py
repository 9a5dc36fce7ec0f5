"""Machine learning jobs for the directory: imputation, entity matching and anomaly detection."""
