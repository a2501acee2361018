"""Rating, forecasting, segmentation and recommendation models trained on the event archives."""
