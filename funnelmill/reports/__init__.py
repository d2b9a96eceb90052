"""Dashboard datasets, computed only from the small reporting marts."""
