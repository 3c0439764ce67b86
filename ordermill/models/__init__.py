"""Models trained on order data: segmentation, repeat purchases, recommendations and forecasts."""
