"""Models trained on adjudicated claims: forecasting, peer segmentation and anomaly detection."""
