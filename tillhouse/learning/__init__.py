"""Machine learning models trained on sales data and the read log."""
