"""Models trained on the ledger: segmentation, nearest neighbours, recommendations, forecasts and outlier detection."""
