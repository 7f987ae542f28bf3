"""Models trained on claims data: predictions, peer segmentation and anomaly scoring."""
