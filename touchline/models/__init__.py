"""Rating, forecasting, clustering and recommendation models trained across all leagues."""
