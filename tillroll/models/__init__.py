"""Payment models: decline risk, volume forecasting, user segmentation and anomaly detection."""
