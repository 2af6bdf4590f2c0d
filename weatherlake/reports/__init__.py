"""Current conditions per city and the datasets for each chart."""
