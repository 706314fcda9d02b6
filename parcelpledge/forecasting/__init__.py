"""Credit liability forecasting models and evaluation metrics."""
