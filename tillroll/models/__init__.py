"""Models trained on cleaned invoice lines: segmentation, forecasting, recommendations and anomaly detection."""
