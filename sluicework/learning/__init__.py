"""Models trained with MLlib on the sales and music tables."""
