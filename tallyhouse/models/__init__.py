"""Data mining and machine learning jobs over the sales history."""
